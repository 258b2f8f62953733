"""Load raw invoice lines through staging into the fact table and the three dimension tables."""
