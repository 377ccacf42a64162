"""DuckDB SQL for the corpus queries, limited to columns with a single correct result."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+')"

EXACT_DUPLICATE_GROUPS = r"""
    SELECT doc_id, first(doc_id) OVER (equal ORDER BY length DESC, doc_id) AS keep_id,
           count(*) OVER equal AS group_size, doc_id = keep_id AS kept, text_sha256
    FROM (
        SELECT doc_id, length(coalesce(text, '')) AS length,
               sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
        FROM documents
    )
    WINDOW equal AS (PARTITION BY text_sha256)
"""

SHINGLE_COMPONENTS = f"""
    WITH RECURSIVE
    sets AS (
        SELECT doc_id, if(len(words) = 0, [], list_distinct([
                   array_to_string(words[i : i + 4], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 4, 1))
               ])) AS shingles
        FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents)
    ),
    postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT a.doc_id AS one, b.doc_id AS other FROM postings a JOIN postings b USING (shingle)
        GROUP BY one, other, a.size, b.size
        HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
    ),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = one
    )
    SELECT doc_id, len(shingles) AS n_shingles, component_id
    FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
        USING (doc_id)
"""
