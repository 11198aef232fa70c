"""DuckDB spellings of the corpus rules, shared by the reference SQL of the
queries. DuckDB's RE2 treats ``\\s`` as ASCII only, so Unicode whitespace is
spelled out as ``\\p{Z}``, TAB..CR and NEL."""

from __future__ import annotations


def clean_sql(expr: str) -> str:
    """The cleaning rule applied to a SQL expression."""
    return (
        "regexp_replace(regexp_replace("
        + expr
        + r", '[^\p{L}\p{N}\p{Z}\t-\r\x{85}&.-]', '', 'g'), '[0-9]', '', 'g')"
    )


def parts_sql(expr: str) -> str:
    """Split at ASCII whitespace runs; a leading run gives an empty first part."""
    trimmed = "regexp_replace(" + expr + r", '[ \t\n\x0B\f\r]+$', '')"
    return (
        f"CASE WHEN {trimmed} = '' THEN []::VARCHAR[] "
        f"ELSE regexp_split_to_array({trimmed}, " + r"'[ \t\n\x0B\f\r]+'" + ") END"
    )


def parsed_lines_sql(table: str) -> str:
    """Every row of a lines table with its fields, count value and reason."""
    return f"""
    SELECT *,
      CASE WHEN len(f) < 3 THEN 'too_few_fields'
           WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+') OR TRY_CAST(f[3] AS BIGINT) IS NULL THEN 'bad_count'
      END AS reason,
      CASE WHEN len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS occurrences
    FROM (SELECT *, string_split(line, chr(9)) AS f FROM {table})
    """


def valid_records_sql(table: str) -> str:
    """Valid rows: key, raw n-gram, year (four digits or null), occurrences."""
    return f"""
    SELECT key, f[1] AS raw,
      CASE WHEN regexp_full_match(f[2], '[0-9]{{4}}') THEN CAST(f[2] AS INTEGER) END AS year,
      occurrences
    FROM ({parsed_lines_sql(table)}) WHERE reason IS NULL
    """


def cleaned_records_sql(table: str) -> str:
    return f"SELECT key, {clean_sql('raw')} AS ngram, year, occurrences FROM ({valid_records_sql(table)})"


def split_sql(table_sql: str) -> str:
    """Add w1, w2, w3, n_parts, is_trigram to rows with an ``ngram`` column."""
    return f"""
    SELECT *, coalesce(p[1], '') AS w1, coalesce(p[2], '') AS w2, coalesce(p[3], '') AS w3,
      len(p) AS n_parts, (len(p) = 3 AND p[1] <> '') AS is_trigram
    FROM (SELECT *, {parts_sql('ngram')} AS p FROM ({table_sql}))
    """


def knowledge_base_sql(records_sql: str) -> str:
    """The pooled knowledge base of cleaned records (ngram, occurrences)."""
    return f"""
    WITH g AS (SELECT ngram, CAST(sum(occurrences) AS BIGINT) AS r FROM ({records_sql}) GROUP BY ngram),
    t AS (SELECT CAST(sum(r) AS BIGINT) AS n FROM g),
    s AS (SELECT ngram, r, r / (2.0 * n) AS prob FROM g, t WHERE n <> 0)
    SELECT ngram, w1, w2, w3, is_trigram, r, prob,
      CAST(row_number() OVER (PARTITION BY w1, w2 ORDER BY prob DESC, ngram) AS INTEGER) AS rank
    FROM ({split_sql('SELECT * FROM s')})
    """


def next_word_sql(records_sql: str) -> str:
    """Trigram conditional probabilities of cleaned records (ngram, occurrences)."""
    return f"""
    WITH g AS (SELECT ngram, sum(occurrences) AS r FROM ({records_sql}) GROUP BY ngram),
    t AS (SELECT w1, w2, w3, CAST(sum(r) AS BIGINT) AS r FROM ({split_sql('SELECT * FROM g')})
          WHERE is_trigram GROUP BY w1, w2, w3),
    c AS (SELECT *, r / sum(r) OVER (PARTITION BY w1, w2) AS cond_prob,
                 sum(r) OVER (PARTITION BY w1, w2) AS ctx_total FROM t)
    SELECT w1, w2, w3, r, cond_prob,
      CAST(row_number() OVER (PARTITION BY w1, w2 ORDER BY cond_prob DESC, w3) AS INTEGER) AS rank
    FROM c WHERE ctx_total <> 0
    """
