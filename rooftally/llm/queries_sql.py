"""DuckDB reference SQL for the corpus queries that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WINDOWS = """
    SELECT row_no, start, count(*) OVER five AS width, string_agg(word, ' ') OVER five AS phrase
    FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts)
    WINDOW five AS (PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS.format(text=_LOWERED)} AS words
    FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, phrase AS shingle FROM ({_WINDOWS}) WHERE width = 5 OR start = 0),
sizes AS MATERIALIZED (
    SELECT row_no, doc_id, count(shingle) AS size
    FROM texts LEFT JOIN shingles USING (row_no) GROUP BY ALL),
shared AS (
    SELECT x.row_no AS a, y.row_no AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON a = x.row_no JOIN sizes y ON b = y.row_no
    WHERE 100 * common >= 75 * (x.size + y.size - common)),
reached(row_no, other) AS (
    SELECT row_no, doc_id FROM sizes
    UNION SELECT b, other FROM reached JOIN links ON row_no = a)
SELECT doc_id, size AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (row_no) GROUP BY row_no, doc_id, size
"""

RULE_VERDICTS = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS whole,
        {_WORDS.format(text="text")} AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
windows AS (FROM ({_WINDOWS}) WHERE width = 5),
repeats AS (
    SELECT row_no, count(DISTINCT start + step) AS repeated
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1), range(5) t(step)
    GROUP BY row_no)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND 2 * n_dup_lines <= len(lines) AND 4 * n_symbols <= n_words
        AND word_chars BETWEEN 2 * n_words AND 20 * n_words
        AND 10 * len(regexp_extract_all(whole, '\p{{Lu}}')) <= 4 * length(whole)
        AND 10 * len(regexp_extract_all(whole, '[\pL\pM]')) >= 4 * length(whole) AS kept
FROM texts LEFT JOIN repeats USING (row_no)
"""
