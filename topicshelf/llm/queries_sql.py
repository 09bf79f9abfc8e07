"""Brute-force DuckDB reference queries, without candidate filtering, bounds or fingerprints."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

NEAR_DUPLICATE_COMPONENTS_SQL = rf"""
    WITH RECURSIVE
    worded AS (
        SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' ')
        )) AS shingle
        FROM worded WHERE len(words) > 0),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id, b.doc_id AS other_id, count(*) AS in_both
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS (
        SELECT shared.doc_id, other_id, 2 * in_both = a.n_shingles + b.n_shingles AS is_equal
        FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other_id
        WHERE 100 * in_both >= 75 * (a.n_shingles + b.n_shingles - in_both)),
    reached(doc_id, reached_id) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT reached.doc_id, other_id FROM reached JOIN links ON links.doc_id = reached_id)
    SELECT doc_id, n_shingles,
           (SELECT min(reached_id) FROM reached WHERE doc_id = sizes.doc_id) AS component_id,
           coalesce(
               (SELECT min(other_id) FROM links WHERE doc_id = sizes.doc_id AND is_equal), doc_id
           ) AS representative_id
    FROM sizes
"""

_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP_SQL = f"""
    WITH
    items AS (SELECT item_id, {_WORDS} AS words FROM benchmark),
    windows AS (
        SELECT item_id, unnest(list_transform(
            range(1, greatest(len(words) - 8, 2)), lambda i: words[i:i + 9]
        )) AS phrase
        FROM items WHERE len(words) > 0),
    worded AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    phrases AS (
        SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS start, unnest(list_transform(
            range(1, len(words) - n + 2), lambda i: words[i:i + n - 1]
        )) AS phrase
        FROM worded, (SELECT DISTINCT len(phrase) AS n FROM windows)),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + len(phrase))) AS word
        FROM phrases JOIN windows USING (phrase))
    SELECT doc_id, any_value(n_words) AS n_words, count(DISTINCT word) AS n_hit,
           count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           count(word) > 0 AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM worded) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id
"""

TOP_COLLOCATIONS_SQL = rf"""
    WITH
    pieces AS (
        SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(
            unnest(regexp_split_to_array({_LOWERED}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
        FROM documents),
    occurrences AS (
        SELECT lang, unnest(list_transform(
            range(1, len(words) - size + 2), lambda i: words[i:i + size - 1])) AS words
        FROM pieces, (VALUES (1), (2), (3)) AS sizes(size)),
    counts AS (SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL),
    totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang),
    candidates AS (SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 10),
    cuts AS (SELECT *, unnest(range(1, len(words))) AS k FROM candidates),
    scored AS (
        SELECT cuts.lang, cuts.words, a, head.f AS l, rest.f AS r,
            (1000000::HUGEINT * a * a // (head.f::HUGEINT * rest.f))::BIGINT AS score
        FROM cuts
        JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
        JOIN counts rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
        QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1),
    inside AS (
        SELECT lang, unnest([words[:2], words[2:]]) AS words, a AS longer
        FROM candidates WHERE len(words) = 3),
    surviving AS (
        SELECT *, array_to_string(words, ' ') AS phrase FROM scored
        WHERE NOT EXISTS (
            SELECT 1 FROM inside
            WHERE inside.lang = scored.lang AND inside.words = scored.words
                AND 100 * longer >= 50 * a))
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
        phrase, a, l, r, n, score
    FROM surviving JOIN totals USING (lang) QUALIFY rank <= 2000
"""
