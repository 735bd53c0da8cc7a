"""DuckDB reference SQL for the corpus queries, using brute force over every word window and filter permutation."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, item_id, is_item,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text, false AS is_item FROM documents
          UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text, true AS is_item FROM benchmark)),
item_windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[n + 1:n + 10], ' ') FOR n IN range(greatest(len(words) - 9, 1))]) AS phrase
    FROM texts WHERE is_item AND len(words) > 0),
doc_windows AS (
    SELECT doc_id, unnest(range(len(words) - size + 1)) AS start,
           unnest([array_to_string(words[n + 1:n + size], ' ') FOR n IN range(len(words) - size + 1)]) AS phrase
    FROM (SELECT doc_id, words, unnest((SELECT list(DISTINCT size) FROM item_windows)) AS size
          FROM texts WHERE NOT is_item)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
          FROM doc_windows JOIN item_windows USING (phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE NOT is_item
"""

REPEATED_TEXT_REMOVAL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
places AS (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
phrases AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase
    FROM places WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
repeats AS (
    SELECT *, place + 20 <= n_words AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS repeated
    FROM phrases),
judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM repeats)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words, quality = 1 AS good, toxic = 1 AS is_toxic
    FROM documents LEFT JOIN labels USING (doc_id)),
judged AS (
    SELECT part, good, is_toxic,
           if(len(words) < 50, 'A', '') || if(100 * len(list_distinct(words)) < 65 * len(words), 'B', '')
           || if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', '')
           || if(regexp_matches(body, '[#$%&*|]'), 'D', '')
           || if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '') AS fails
    FROM texts),
kinds AS (SELECT *, count(*) AS n FROM judged GROUP BY ALL),
orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)),
tried AS (
    SELECT *, filter_order[step] AS letter, contains(fails, letter) AS failing,
           translate(fails, left(filter_order, step - 1), '') <> fails AS gone
    FROM kinds, orders, range(1, 6) AS steps(step) WHERE length(filter_order) = 5),
counted AS (
    SELECT part, filter_order, step::INT AS step, letter,
           sum(if(NOT gone AND NOT failing, n, 0))::BIGINT AS kept,
           sum(if(NOT gone AND failing, n, 0))::BIGINT AS removed,
           sum(if(gone AND failing, n, 0))::BIGINT AS redundant,
           sum(if(fails = letter, n, 0))::BIGINT AS unique_fails,
           sum(if(NOT gone AND failing AND good, n, 0))::BIGINT AS good_lost,
           sum(if(NOT gone AND failing AND is_toxic, n, 0))::BIGINT AS toxic_lost
    FROM tried GROUP BY ALL)
SELECT * EXCLUDE letter, (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counted
"""
