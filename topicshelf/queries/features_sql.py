"""DuckDB reference SQL for the feature queries.

Vectors are represented as ``(seq, bucket, weight)`` rows. The helper functions build CTEs shared
by the other SQL modules.
"""


def lowercase_sql(expr: str) -> str:
    """Build full Unicode lowercasing SQL. DuckDB mishandles dotted capital I and final sigma."""
    replaced = f"replace({expr}, 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({replaced}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


LOWER_TEXT = lowercase_sql("concat_ws(' ', title, summary)")
_WORDS = f"regexp_extract_all({LOWER_TEXT}, '[a-z]{{3,}}')"


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value})::UBIGINT * {factor}::UBIGINT & 4294967295::UBIGINT)"


def _rotate_left(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 2**bits)} | ({value} >> {32 - bits}))"


def _xor_shift_right(value: str, bits: int) -> str:
    return f"xor({value}, {value} >> {bits})"


def _hash_buckets_sql(tokens: str) -> str:
    """Build SQL to bucket each distinct word: signed 32-bit MurmurHash3, seed 42, modulo 3000."""
    block = " + ".join(
        f"ascii(word[i + {pos + 1}])::BIGINT * {256**pos}" for pos in range(4)
    )
    mixed = _multiply_uint32(
        _rotate_left(_multiply_uint32(block, 0xCC9E2D51), 15), 0x1B873593
    )
    step = _multiply_uint32(f"{_rotate_left('xor(h, k)', 13)} * 5 + {0xE6546B64}", 1)
    return f"""
        WITH mixed AS (
            SELECT word, length(word) // 4 AS whole,
                   list_transform(range(0, length(word) + 1, 4), lambda i: {mixed}) AS blocks
            FROM (SELECT DISTINCT word FROM {tokens})),
        body AS (
            SELECT word, xor(xor(
                list_reduce(list_prepend(42::UBIGINT, blocks[:whole]), lambda h, k: {step}),
                blocks[whole + 1]), length(word)::UBIGINT) AS h
            FROM mixed),
        once AS (SELECT word, {_multiply_uint32(_xor_shift_right("h", 16), 0x85EBCA6B)} AS h FROM body),
        twice AS (SELECT word, {_multiply_uint32(_xor_shift_right("h", 13), 0xC2B2AE35)} AS h FROM once),
        hashed AS (SELECT word, {_xor_shift_right("h", 16)}::BIGINT AS h FROM twice)
        SELECT word, (((h - h // {2**31} * {2**32}) % 3000 + 3000) % 3000)::INT AS bucket
        FROM hashed"""


def tokens_sql(source: str) -> str:
    """Build SQL returning one ``(seq, word)`` row per token, excluding stop words."""
    return f"""
        SELECT * FROM (SELECT seq, unnest({_WORDS}) AS word FROM {source})
        WHERE word NOT IN (SELECT word FROM stop_words)"""


def hashed_tokens_sql(source: str) -> str:
    """Build SQL returning one ``(seq, word, bucket)`` row per token, excluding stop words."""
    return f"""
        WITH plain_uses AS ({tokens_sql(source)})
        SELECT seq, word, bucket FROM plain_uses JOIN ({_hash_buckets_sql("plain_uses")}) USING (word)"""


def tfidf_ctes(source: str) -> str:
    """Build the TF-IDF CTEs ``uses``, ``counts``, ``idfs`` and ``vectors`` for a table."""
    return f"""
        uses AS ({hashed_tokens_sql(source)}),
        counts AS (SELECT seq, bucket, count(*) AS tf FROM uses GROUP BY ALL),
        idfs AS (
            SELECT bucket::INT AS bucket, count(seq) AS doc_freq,
                   if(doc_freq < 2, 0, ln(((SELECT count(*) FROM {source}) + 1) / (count(seq) + 1)))
                       AS idf
            FROM range(3000) buckets(bucket) LEFT JOIN counts USING (bucket) GROUP BY bucket),
        vectors AS (
            SELECT seq, bucket, tf * idf AS weight FROM counts JOIN idfs USING (bucket)
            WHERE idf > 0)"""


FETCHES = """(
    SELECT DISTINCT fetch_seq AS seq, fetched_at, entry_id, title, summary FROM feed_entries)"""

FETCH_VECTORS = f"""
    SELECT seq, bucket, count(*) * idf AS weight
    FROM ({hashed_tokens_sql(FETCHES)}) JOIN idfs USING (bucket)
    WHERE idf > 0 GROUP BY seq, bucket, idf"""

NORMALIZE_TEXT_SQL = f"""
    SELECT seq, trim(regexp_replace({LOWER_TEXT}, '[^a-z]+', ' ', 'g')) AS combined_text
    FROM papers"""

TOKENIZE_SQL = f"""
    SELECT seq, words, list_filter(words, lambda w: NOT list_contains(stops, w)) AS filtered_words
    FROM (SELECT seq, {_WORDS} AS words, (SELECT coalesce(list(word), []) FROM stop_words) AS stops
          FROM papers)"""

REMOVE_STOP_WORDS_SQL = f"""
    SELECT seq, filtered_words, (len(words) - len(filtered_words))::INT AS removed
    FROM ({TOKENIZE_SQL})"""

HASHED_TERM_FREQUENCY_SQL = f"WITH {tfidf_ctes('papers')} SELECT * FROM counts"

INVERSE_DOCUMENT_FREQUENCY_SQL = f"WITH {tfidf_ctes('papers')} SELECT * FROM idfs"

TFIDF_FEATURES_SQL = f"WITH {tfidf_ctes('papers')} SELECT * FROM vectors"

TFIDF_UNIT_LENGTH_SQL = f"""
    WITH {tfidf_ctes("papers")},
    norms AS (SELECT seq, sqrt(sum(weight * weight)) AS norm FROM vectors GROUP BY seq)
    SELECT seq, bucket, weight / norm AS weight, norm FROM vectors JOIN norms USING (seq)"""

APPLY_FEATURE_MODEL_SQL = f"""
    WITH {tfidf_ctes("papers")}
    SELECT seq AS fetch_seq, bucket, weight FROM ({FETCH_VECTORS})"""

BUCKET_VOCABULARY_SQL = f"""
    WITH words AS (
        SELECT word, bucket, count(*) AS occurrences, count(DISTINCT seq) AS doc_freq
        FROM ({hashed_tokens_sql("papers")}) GROUP BY ALL)
    SELECT *, count(*) OVER (PARTITION BY bucket) AS words_in_bucket,
           row_number() OVER (PARTITION BY bucket ORDER BY occurrences DESC, word)::INT AS rank,
           occurrences / sum(occurrences) OVER (PARTITION BY bucket) AS bucket_share
    FROM words"""
