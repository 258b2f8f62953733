"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length."""
