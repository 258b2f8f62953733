"""DuckDB reference queries that the tests use to verify some of the corpus jobs."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS content FROM documents)
WINDOW equal AS (PARTITION BY content)
"""

_WORDS_SQL = rf"SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents"

SIMILARITY_COMPONENTS_SQL = f"""
WITH RECURSIVE
  shingles AS (SELECT DISTINCT doc_id, unnest([array_to_string(words[i + 1 : i + 5], ' ')
                                               FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
               FROM ({_WORDS_SQL}) WHERE len(words) > 0),
  sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
  links AS (SELECT a.doc_id, b.doc_id AS other, a.size, count(*) = greatest(a.size, b.size) AS same_set
            FROM sized a JOIN sized b USING (shingle)
            GROUP BY a.doc_id, b.doc_id, a.size, b.size
            HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
  reached AS (SELECT doc_id, doc_id AS other FROM documents
              UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other),
  sets AS (SELECT doc_id, size, min(other) AS set_id FROM links WHERE same_set GROUP BY ALL)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id, coalesce(sets.set_id, doc_id) AS set_id
FROM reached LEFT JOIN sets USING (doc_id)
GROUP BY ALL
"""
