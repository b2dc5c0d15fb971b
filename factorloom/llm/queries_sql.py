"""DuckDB reference implementations of the corpus queries expressible in SQL, used as an independent check."""

import string

_LOWER_CASE = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

PHRASE_COLLOCATIONS_SQL = rf"""
WITH clauses AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array({_LOWER_CASE}, '[.,;:!?\x0A-\x0D]')), '[^ \t]+') AS words
    FROM documents),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM clauses GROUP BY lang),
frequent AS (
    SELECT lang, phrase, count(*) AS uses
    FROM (SELECT lang,
                 unnest([array_to_string(words[i : i + more], ' ') FOR i IN range(1, len(words) - more + 1)]) AS phrase
          FROM clauses, range(5) lengths(more))
    GROUP BY ALL HAVING uses >= 100),
candidates AS (SELECT lang, phrase, uses AS a, string_split(phrase, ' ') AS words FROM frequent WHERE len(words) > 1),
inner_phrases AS (
    SELECT lang, array_to_string(words[i : j], ' ') AS phrase, max(a) AS longer
    FROM candidates, range(1, 6) firsts(i), range(1, 6) lasts(j)
    WHERE i < j AND j <= len(words) AND j - i + 1 < len(words) GROUP BY ALL),
weakest_cuts AS (
    SELECT c.lang, c.phrase, a, head.uses AS l, tail.uses AS r, n,
           (1000::HUGEINT * a * n // (head.uses::HUGEINT * tail.uses))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut
          FROM candidates JOIN totals USING (lang) LEFT JOIN inner_phrases USING (lang, phrase)
          WHERE coalesce(longer, 0) < a) c
         JOIN frequent head ON head.lang = c.lang AND head.phrase = array_to_string(words[: cut], ' ')
         JOIN frequent tail ON tail.lang = c.lang AND tail.phrase = array_to_string(words[cut + 1 :], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, cut) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM weakest_cuts QUALIFY rank <= 2000"""
