"""Reference SQL (DuckDB) for the jobs whose result SQL can state exactly.

Each constant is a whole query over the landed tables registered as views
under their table names. Tests run the Spark job of the same name and compare
the two results. The queries are deliberately plain, single-machine SQL: they
state *what* a job returns, not how the Spark job computes it.
"""

# The current record of each review: latest fetch, then more thumbs-up, then
# a later review time, then smaller text; nulls rank least.
CURRENT = """cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY review_id
      ORDER BY fetched_at DESC, thumbs_up_count DESC NULLS LAST, "at" DESC NULLS LAST,
               content ASC NULLS FIRST, app_id, language, country, fetch_rank, score,
               app_version) AS rn
    FROM store_reviews) WHERE rn = 1)"""

# The latest analysis of each review and its nouns.
NOUNS = """lat AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY review_id ORDER BY analyzed_at DESC, analyzer DESC, tokens) AS rn
    FROM review_tags) WHERE rn = 1),
nouns AS (
  SELECT review_id,
         coalesce([t.word FOR t IN tokens IF t.pos = 'Noun'], []::VARCHAR[]) AS nouns
  FROM lat)"""

# The prepared training table: nouns minus stopwords (ignoring case), joined.
PREPARED = CURRENT + ",\n" + NOUNS + """,
stop AS (SELECT DISTINCT lower(regexp_replace(line, '\\r$', '')) AS sw FROM stopword_lines),
toks AS (SELECT review_id, unnest(nouns) AS w, unnest(generate_series(1, len(nouns))) AS pos
         FROM nouns),
kept AS (SELECT review_id, list(w ORDER BY pos) AS filtered FROM toks
         WHERE w IS NOT NULL AND lower(w) NOT IN (SELECT sw FROM stop) GROUP BY review_id),
prepared AS (
  SELECT c.review_id, c.app_id, c.score,
         coalesce(k.filtered, []::VARCHAR[]) AS filtered_nouns,
         array_to_string(coalesce(k.filtered, []::VARCHAR[]), ' ') AS filtered_nouns_str,
         CASE WHEN c.score >= 4 THEN 1 WHEN c.score <= 3 THEN 0 END AS label
  FROM cur c LEFT JOIN kept k USING (review_id))"""

# Vocabulary: the 10,000 most frequent word tokens of the prepared rows.
VOCAB = PREPARED + """,
terms AS (SELECT review_id, label,
                 unnest(regexp_extract_all(lower(filtered_nouns_str), '[\\p{L}\\p{N}_]{2,}'))
                 AS term
          FROM prepared),
tf AS (SELECT review_id, label, term, count(*) AS tf FROM terms GROUP BY ALL),
stats AS (SELECT term, sum(tf)::BIGINT AS n, count(*) AS doc_freq,
                 sum(CASE WHEN label = 1 THEN tf ELSE 0 END)::BIGINT AS n_pos,
                 sum(CASE WHEN label = 0 THEN tf ELSE 0 END)::BIGINT AS n_neg
          FROM tf GROUP BY term),
vocab AS (SELECT * FROM (
            SELECT *, (row_number() OVER (ORDER BY n DESC, term) - 1)::INT AS term_index
            FROM stats) WHERE term_index < 10000),
counts AS (SELECT t.review_id, v.term_index, t.term, t.tf::BIGINT AS tf
           FROM tf t JOIN vocab v USING (term)),
ndocs AS (SELECT count(*) AS n_docs FROM prepared)"""

# The closed-form lexicon and per-review hit counts.
LEXICON = VOCAB + """,
totals AS (SELECT sum(n_pos)::HUGEINT AS P, sum(n_neg)::HUGEINT AS N, count(*)::HUGEINT AS V
           FROM vocab),
lexicon AS (
  SELECT term,
         CASE WHEN d > 0 THEN 1 ELSE -1 END AS polarity,
         ln(n_pos + 1) + ln(N + V) - ln(n_neg + 1) - ln(P + V) AS coefficient
  FROM (SELECT v.term, v.n_pos, v.n_neg, t.P, t.N, t.V,
               (v.n_pos + 1)::HUGEINT * (t.N + t.V) - (v.n_neg + 1)::HUGEINT * (t.P + t.V) AS d
        FROM vocab v, totals t) WHERE d <> 0),
ptoks AS (SELECT review_id, unnest(regexp_extract_all(filtered_nouns_str, '\\S+')) AS tok
          FROM prepared),
hits AS (SELECT p.review_id,
                count(*) FILTER (WHERE l.polarity = 1) AS pos,
                count(*) FILTER (WHERE l.polarity = -1) AS neg
         FROM ptoks p JOIN lexicon l ON p.tok = l.term GROUP BY p.review_id),
pcounts AS (SELECT p.review_id, p.app_id, p.score,
                   coalesce(h.pos, 0)::BIGINT AS pos, coalesce(h.neg, 0)::BIGINT AS neg
            FROM prepared p LEFT JOIN hits h USING (review_id)),
flags AS (SELECT *, CASE WHEN score IN (4, 5) AND pos < neg THEN 'inflated'
                         WHEN score IN (1, 2, 3) AND pos > neg THEN 'deflated' END AS flag
          FROM pcounts),
pflags AS (SELECT *, CASE WHEN score IN (4, 5) AND neg > 0 THEN 'inflated'
                          WHEN score IN (1, 2) AND pos > 0 THEN 'deflated' END AS flag
           FROM pcounts)"""

# Latest prediction per review and model, and star labels of current reviews.
PREDICTIONS = CURRENT + """,
ns AS (SELECT * EXCLUDE (rn) FROM (
         SELECT *, row_number() OVER (PARTITION BY review_id, model_name
                                      ORDER BY scored_at DESC, logits) AS rn
         FROM neural_scores) WHERE rn = 1),
preds AS (
  SELECT review_id, model_name,
         (logits IS NOT NULL AND len(logits) = 2 AND logits[1] IS NOT NULL
          AND logits[2] IS NOT NULL AND NOT isnan(logits[1]) AND NOT isnan(logits[2]))
           AS usable,
         logits[2]::DOUBLE - logits[1]::DOUBLE AS margin,
         CASE WHEN logits[2] > logits[1] THEN 1 ELSE 0 END AS predicted
  FROM ns),
labels AS (SELECT review_id, CASE WHEN score >= 4 THEN 1 ELSE 0 END AS label
           FROM cur WHERE score IS NOT NULL),
lp AS (SELECT p.*, l.label FROM preds p JOIN labels l USING (review_id) WHERE p.usable)"""

RATING_HISTOGRAM = "WITH " + CURRENT + """,
c AS (SELECT app_id, score, count(*) AS n FROM cur WHERE score IS NOT NULL GROUP BY ALL)
SELECT app_id, score, n, n / sum(n) OVER (PARTITION BY app_id) AS share FROM c"""

AVERAGE_RATING_BY_APP = "WITH " + CURRENT + """
SELECT app_id, count(*) AS n_reviews, count(score) AS n_rated, avg(score) AS mean_score
FROM cur GROUP BY ROLLUP (app_id)"""

MONTHLY_RATING_TREND = "WITH " + CURRENT + """
SELECT app_id, strftime(timezone('UTC', "at"), '%Y-%m') AS month, count(*) AS n,
       avg(score) AS mean_score
FROM cur WHERE "at" IS NOT NULL GROUP BY ALL"""

RATING_BY_APP_VERSION = "WITH " + CURRENT + """
SELECT app_id, app_version, count(*) AS n, avg(score) AS mean_score FROM cur GROUP BY ALL"""

MOST_HELPFUL_REVIEWS = "WITH " + CURRENT + """
SELECT app_id, rank::INT AS rank, review_id, thumbs_up_count, score, content FROM (
  SELECT *, row_number() OVER (PARTITION BY app_id
                               ORDER BY thumbs_up_count DESC NULLS LAST, review_id) AS rank
  FROM cur) WHERE rank <= 5"""

CAPPED_REVIEWS_BY_RELEVANCE = "WITH " + CURRENT + """
SELECT app_id, review_id, fetch_rank, score, content FROM (
  SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY fetch_rank, review_id) AS r
  FROM cur) WHERE r <= 1000"""

FILTER_REVIEWS_BY_SCORE = "WITH " + CURRENT + """
SELECT review_id, app_id, score, content FROM cur WHERE score IN (1, 2)"""

FIRST_REVIEW_SNIPPETS = "WITH " + CURRENT + """
SELECT review_id, score, substring(content, 1, 30) AS snippet
FROM cur ORDER BY review_id LIMIT 20"""

BLANK_NON_HANGUL = "WITH " + CURRENT + """
SELECT review_id, regexp_replace(content, '[^가-힣]', ' ', 'g') AS blanked FROM cur"""

DROP_INCOMPLETE_REVIEWS = "WITH " + CURRENT + """
SELECT review_id, app_id, score, content FROM cur
WHERE score IS NOT NULL AND content IS NOT NULL"""

DEDUPE_REVIEW_CONTENT = "WITH " + CURRENT + """
SELECT min(review_id) AS review_id, content, thumbs_up_count, score, count(*) AS n_copies
FROM cur GROUP BY content, thumbs_up_count, score"""

DENSE_REVIEW_IDS = "WITH " + CURRENT + """
SELECT review_id, row_number() OVER (ORDER BY "at" ASC NULLS LAST, review_id) AS seq FROM cur"""

SEEDED_SPLIT = """
SELECT review_id,
       (('0x' || substr(md5('42:' || review_id::VARCHAR), 1, 8))::UBIGINT % 100) >= 80
         AS is_test
FROM (SELECT DISTINCT review_id FROM store_reviews)"""

CONTENT_TERM_COUNTS = "WITH " + CURRENT + """,
t AS (SELECT review_id,
             unnest(regexp_extract_all(lower(content), '[\\p{L}\\p{N}_]{2,}')) AS term
      FROM cur WHERE content IS NOT NULL)
SELECT term, count(*) AS n, count(DISTINCT review_id) AS n_reviews FROM t GROUP BY term"""

NOUNS_FROM_TAGS = "WITH " + NOUNS + "\nSELECT review_id, nouns FROM nouns"

_NOUN_COUNTS = NOUNS + """,
occ AS (SELECT review_id, unnest(nouns) AS term FROM nouns),
nc AS (SELECT term, count(*) AS n FROM occ WHERE length(term) >= 2 GROUP BY term)"""

RANKED_NOUN_COUNTS = "WITH " + _NOUN_COUNTS + """
SELECT term, n, (row_number() OVER (ORDER BY n DESC, term))::INT AS rank FROM nc"""

TERM_COUNTS_BY_BAND = "WITH " + CURRENT + ",\n" + NOUNS + """,
occ AS (SELECT n.review_id, c.score, unnest(n.nouns) AS term
        FROM nouns n JOIN cur c USING (review_id) WHERE c.score IS NOT NULL)
SELECT term, count(*) AS n_all, count(*) FILTER (WHERE score <= 3) AS n_low
FROM occ WHERE length(term) >= 2 GROUP BY term"""

STOPWORD_SET = """
SELECT regexp_replace(line, '\\r$', '') AS term, min(line_no) AS first_line,
       count(*) AS n_lines
FROM stopword_lines GROUP BY 1"""

STOPWORD_CANDIDATES = "WITH " + _NOUN_COUNTS + """,
sw AS (SELECT DISTINCT lower(regexp_replace(line, '\\r$', '')) AS lt FROM stopword_lines),
un AS (SELECT * FROM nc WHERE lower(term) NOT IN (SELECT lt FROM sw))
SELECT term, n, rank::INT AS rank FROM (
  SELECT term, n, row_number() OVER (ORDER BY n DESC, term) AS rank FROM un) WHERE rank <= 50"""

NEURAL_SENTIMENT_REPORT = "WITH " + PREDICTIONS + """
SELECT model_name, count(*) AS n_scored, count(*) FILTER (WHERE predicted = 1) AS n_positive,
       avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM lp GROUP BY model_name"""

PRECISION_RECALL_F1 = "WITH " + PREDICTIONS + """,
c AS (SELECT model_name,
             count(*) FILTER (WHERE predicted = 1 AND label = 1) AS tp,
             count(*) FILTER (WHERE predicted = 1 AND label = 0) AS fp,
             count(*) FILTER (WHERE predicted = 0 AND label = 1) AS fn
      FROM lp GROUP BY model_name)
SELECT model_name, tp, fp, fn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c"""

ROC_AUC = "WITH " + PREDICTIONS + """,
r AS (SELECT model_name, label,
             rank() OVER (PARTITION BY model_name ORDER BY margin)
               + (count(*) OVER (PARTITION BY model_name, margin) - 1) / 2.0 AS midrank
      FROM lp),
s AS (SELECT model_name, count(*) FILTER (WHERE label = 1) AS n_pos,
             count(*) FILTER (WHERE label = 0) AS n_neg,
             sum(CASE WHEN label = 1 THEN midrank ELSE 0 END) AS rs
      FROM r GROUP BY model_name)
SELECT model_name, n_pos, n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0
            THEN (rs - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS auc
FROM s"""

ATTACH_PREDICTIONS = "WITH " + PREDICTIONS + """,
p AS (SELECT review_id, predicted::DOUBLE AS predicted_label FROM preds
      WHERE model_name = 'clf-tuned' AND usable)
SELECT c.review_id, c.score, p.predicted_label,
       CASE WHEN p.predicted_label = 1.0 THEN 'Positive' ELSE 'Negative' END AS sentiment
FROM cur c LEFT JOIN p USING (review_id)"""

NEURAL_CORRECTED_RATING = "WITH " + PREDICTIONS + """,
p AS (SELECT review_id, predicted FROM preds WHERE model_name = 'clf-tuned' AND usable),
f AS (SELECT c.app_id, c.score, p.predicted,
             CASE WHEN c.score IN (4, 5) AND p.predicted = 0 THEN 'inflated'
                  WHEN c.score IN (1, 2, 3) AND p.predicted = 1 THEN 'deflated' END AS flag
      FROM cur c LEFT JOIN p USING (review_id))
SELECT app_id, count(*) AS n_reviews, count(predicted) AS n_predicted,
       count(*) FILTER (WHERE flag = 'inflated') AS n_inflated,
       count(*) FILTER (WHERE flag = 'deflated') AS n_deflated,
       avg(score) AS mean_before, avg(score) FILTER (WHERE flag IS NULL) AS mean_after
FROM f GROUP BY ROLLUP (app_id)"""

TOP_REPEATED_TEXTS_BY_SENTIMENT = "WITH " + PREDICTIONS + """,
t AS (SELECT p.model_name,
             CASE WHEN p.usable AND p.predicted = 1 THEN 'Positive' ELSE 'Negative' END
               AS sentiment,
             c.content
      FROM preds p JOIN cur c USING (review_id) WHERE c.content IS NOT NULL),
g AS (SELECT model_name, sentiment, content, count(*) AS n FROM t GROUP BY ALL)
SELECT model_name, sentiment, rank::INT AS rank, content, n FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name, sentiment
                               ORDER BY n DESC, content) AS rank FROM g) WHERE rank <= 10"""

TOP_TERMS_BY_SENTIMENT = """WITH ns AS (SELECT * EXCLUDE (rn) FROM (
         SELECT *, row_number() OVER (PARTITION BY review_id, model_name
                                      ORDER BY scored_at DESC, logits) AS rn
         FROM neural_scores) WHERE rn = 1),
preds AS (
  SELECT review_id, model_name,
         CASE WHEN logits IS NOT NULL AND len(logits) = 2 AND logits[1] IS NOT NULL
                   AND logits[2] IS NOT NULL AND NOT isnan(logits[1])
                   AND NOT isnan(logits[2]) AND logits[2] > logits[1]
              THEN 'Positive' ELSE 'Negative' END AS sentiment
  FROM ns),
""" + NOUNS + """,
occ AS (SELECT p.model_name, p.sentiment, unnest(n.nouns) AS term
        FROM preds p JOIN nouns n USING (review_id)),
g AS (SELECT model_name, sentiment, term, count(*) AS n FROM occ GROUP BY ALL)
SELECT model_name, sentiment, rank::INT AS rank, term, n FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name, sentiment
                               ORDER BY n DESC, term) AS rank FROM g) WHERE rank <= 10"""

PREPARE_TRAINING_REVIEWS = "WITH " + PREPARED + """
SELECT review_id, app_id, score, filtered_nouns, filtered_nouns_str, label FROM prepared"""

READ_PREPARED_REVIEWS = "WITH " + PREPARED + """
SELECT review_id, score, filtered_nouns_str, label FROM prepared"""

BUILD_VOCABULARY = "WITH " + VOCAB + "\nSELECT term, term_index, n, doc_freq FROM vocab"

COUNT_VECTORS = "WITH " + VOCAB + "\nSELECT review_id, term_index, term, tf FROM counts"

COUNT_VECTOR_TOTALS = "WITH " + VOCAB + """,
t AS (SELECT term, sum(tf)::BIGINT AS total FROM counts GROUP BY term)
SELECT term, total, (row_number() OVER (ORDER BY total DESC, term))::INT AS rank FROM t"""

IDF_WEIGHTS = "WITH " + VOCAB + """
SELECT c.review_id, c.term, c.tf * ln((d.n_docs + 1) / (v.doc_freq + 1)) AS weight
FROM counts c JOIN vocab v USING (term), ndocs d"""

TFIDF_WEIGHTS = "WITH " + VOCAB + """,
raw AS (SELECT c.review_id, c.term,
               c.tf * (ln((d.n_docs + 1) / (v.doc_freq + 1)) + 1) AS raw
        FROM counts c JOIN vocab v USING (term), ndocs d)
SELECT review_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_id)) AS weight
FROM raw"""

INDEX_LABELS = "WITH " + PREPARED + """,
c AS (SELECT label, count(*) AS n FROM prepared WHERE label IS NOT NULL GROUP BY label)
SELECT label, n, (row_number() OVER (ORDER BY n DESC, label::VARCHAR) - 1)::DOUBLE
  AS label_index
FROM c"""

EXACT_SPLIT = "WITH " + PREPARED + """,
l AS (SELECT review_id FROM prepared WHERE label IS NOT NULL),
k AS (SELECT ceil(0.2 * count(*)) AS k FROM l)
SELECT review_id, rn <= k AS is_test FROM (
  SELECT review_id, row_number() OVER (ORDER BY md5('42:' || review_id::VARCHAR), review_id)
    AS rn FROM l), k"""

POLARITY_LEXICON = "WITH " + LEXICON + "\nSELECT term, polarity, coefficient FROM lexicon"

POLARITY_COUNTS = "WITH " + LEXICON + "\nSELECT review_id, app_id, score, pos, neg FROM pcounts"

FLAG_CONTRADICTIONS = "WITH " + LEXICON + "\nSELECT review_id, score, pos, neg, flag FROM flags"

FLAG_BY_PRESENCE = "WITH " + LEXICON + "\nSELECT review_id, score, flag FROM pflags"

CONTRADICTION_EXAMPLES = "WITH " + LEXICON + """
SELECT flag, rank::INT AS rank, review_id, score, filtered_nouns_str FROM (
  SELECT f.flag, f.review_id, f.score, p.filtered_nouns_str,
         row_number() OVER (PARTITION BY f.flag ORDER BY f.review_id) AS rank
  FROM flags f JOIN prepared p USING (review_id) WHERE f.flag IS NOT NULL) WHERE rank <= 2"""

REMOVE_CONTRADICTIONS = "WITH " + LEXICON + """
SELECT review_id, app_id, score FROM flags WHERE flag IS NULL"""

_CORRECTED = """
SELECT app_id, count(*) AS n_reviews, count(flag) AS n_flagged, avg(score) AS mean_before,
       avg(score) FILTER (WHERE flag IS NULL) AS mean_after
FROM {flags} GROUP BY ROLLUP (app_id)"""

CORRECTED_RATING = "WITH " + LEXICON + _CORRECTED.format(flags="flags")

PRESENCE_CORRECTED_RATING = "WITH " + LEXICON + _CORRECTED.format(flags="pflags")

CONTRADICTION_RATE_BY_MONTH = "WITH " + LEXICON + """,
m AS (SELECT f.app_id, strftime(timezone('UTC', c."at"), '%Y-%m') AS month, f.flag
      FROM flags f JOIN cur c USING (review_id) WHERE c."at" IS NOT NULL)
SELECT app_id, month, count(*) AS n,
       count(*) FILTER (WHERE flag = 'inflated') AS n_inflated,
       count(*) FILTER (WHERE flag = 'deflated') AS n_deflated,
       (count(*) FILTER (WHERE flag IS NOT NULL)) / count(*) AS flagged_share
FROM m GROUP BY ALL"""

ENCODE_REVIEWS = "WITH " + PREPARED + """,
o AS (SELECT review_id, unnest(filtered_nouns) AS term,
             unnest(generate_series(1, len(filtered_nouns))) AS pos FROM prepared),
v AS (SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term) + 1)::INT AS id
      FROM o GROUP BY term),
e AS (SELECT o.review_id, list(v.id ORDER BY o.pos) AS ids
      FROM o JOIN v USING (term) WHERE o.pos <= 64 GROUP BY o.review_id),
r AS (SELECT p.review_id, coalesce(e.ids, []::INT[]) AS ids
      FROM prepared p LEFT JOIN e USING (review_id))
SELECT review_id,
       list_concat(ids, [0 FOR x IN range(64 - len(ids))]) AS input_ids,
       list_concat([1 FOR x IN range(len(ids))], [0 FOR x IN range(64 - len(ids))])
         AS attention_mask
FROM r"""

# Value of a query parameter of a URL (trimmed; first non-empty occurrence;
# percent-decoded; '' when absent).
_PARAM = """coalesce(url_decode([
    CASE WHEN strpos(p, '=') > 0 THEN substr(p, strpos(p, '=') + 1) ELSE '' END
    FOR p IN string_split(regexp_extract(trim(url), '^[^?]*\\?([^#]*)', 1), '&')
    IF split_part(p, '=', 1) = '{key}' AND strpos(p, '=') > 0
       AND substr(p, strpos(p, '=') + 1) <> ''][1]), '')"""

APP_TARGETS = f"""
SELECT url_id, {_PARAM.format(key='id')} AS app_id, {_PARAM.format(key='hl')} AS language,
       {_PARAM.format(key='gl')} AS country
FROM store_urls"""

_TARGETS = f"""targets AS (SELECT DISTINCT {_PARAM.format(key='id')} AS app_id FROM store_urls),
tg AS (SELECT app_id FROM targets WHERE app_id <> '')"""

INGEST_STORE_REVIEWS = "WITH " + CURRENT + ",\n" + _TARGETS + """
SELECT review_id, app_id, CAST(timezone('UTC', "at") AS DATE) AS review_date, score,
       thumbs_up_count::BIGINT AS thumbs_up, content
FROM cur WHERE app_id IN (SELECT app_id FROM tg)"""

VALIDATE_STORE_RECORDS = "WITH " + _TARGETS + """,
r AS (SELECT *, count(*) OVER (PARTITION BY review_id, app_id, language, country, fetch_rank,
                                            "at", score, thumbs_up_count, content,
                                            app_version, fetched_at) AS copies
      FROM store_reviews),
x AS (
  SELECT review_id, 'null_score' AS reason FROM r WHERE score IS NULL
  UNION ALL SELECT review_id, 'score_out_of_range' FROM r WHERE score NOT BETWEEN 1 AND 5
  UNION ALL SELECT review_id, 'null_at' FROM r WHERE "at" IS NULL
  UNION ALL SELECT review_id, 'at_after_fetch' FROM r WHERE "at" > fetched_at
  UNION ALL SELECT review_id, 'null_content' FROM r WHERE content IS NULL
  UNION ALL SELECT review_id, 'unknown_app' FROM r
            WHERE app_id IS NULL OR app_id NOT IN (SELECT app_id FROM tg)
  UNION ALL SELECT review_id, 'repeated_landing' FROM r WHERE copies > 1)
SELECT review_id, reason, count(*) AS n_rows FROM x GROUP BY ALL"""

FOUR_FIELD_LINES = """
SELECT line_id, f[1] AS row_index, f[2] AS period, f[3] AS rating, f[4] AS content
FROM (SELECT line_id, string_split(line, ',') AS f FROM export_lines WHERE line_no <> 0)
WHERE len(f) = 4"""

REVIEWS_FROM_PAGES = """
WITH f AS (
  SELECT page_id, app_id,
         regexp_extract_all(html, '<span class="rv-date"[^>]*>(.*?)</span>', 1) AS d,
         regexp_extract_all(html, '(?s)<div class="rv-body"[^>]*>(.*?)</div>', 1) AS b,
         regexp_extract_all(html, '<div class="rv-stars"[^>]*?aria-label="([^"]*)"', 1) AS s
  FROM review_pages),
p AS (SELECT page_id, app_id, d, b, s,
             unnest(generate_series(0, least(len(d), len(b), len(s)) - 1)) AS i FROM f)
SELECT page_id, app_id, i::INT AS position,
       try_strptime(d[i + 1], '%Y년 %m월 %d일')::DATE AS review_date,
       TRY_CAST(nullif(regexp_extract(substr(s[i + 1], 6), '([0-9]+)', 1), '') AS INT) AS score,
       replace(replace(replace(replace(replace(
         regexp_replace(b[i + 1], '<br\\s*/?>', chr(10), 'gi'),
         '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&') AS content
FROM p WHERE i >= 3"""

VERSION_RATING_CHANGE = "WITH " + CURRENT + """,
v AS (SELECT app_id, app_version, count(*) AS n, avg(score) AS mean_score,
             min("at") AS first_at
      FROM cur WHERE app_version IS NOT NULL GROUP BY ALL)
SELECT app_id, app_version, n, mean_score, first_at,
       lag(app_version) OVER w AS prev_version, lag(mean_score) OVER w AS prev_mean,
       mean_score - lag(mean_score) OVER w AS change
FROM v WINDOW w AS (PARTITION BY app_id ORDER BY first_at ASC NULLS LAST, app_version)"""

HELPFUL_WEIGHTED_RATING = "WITH " + CURRENT + """
SELECT app_id, count(*) AS n_rated, avg(score) AS mean_score,
       sum(score * (1 + coalesce(thumbs_up_count, 0))) / sum(1 + coalesce(thumbs_up_count, 0))
         AS weighted_mean
FROM cur WHERE score IS NOT NULL GROUP BY ROLLUP (app_id)"""

CORRECTED_RATING_BY_COUNTRY = "WITH " + LEXICON + """
SELECT f.app_id, c.country, count(*) AS n_reviews, count(f.flag) AS n_flagged,
       avg(f.score) AS mean_before, avg(f.score) FILTER (WHERE f.flag IS NULL) AS mean_after
FROM flags f JOIN cur c USING (review_id) GROUP BY f.app_id, c.country"""

RATING_TURNING_POINTS = "WITH " + CURRENT + """,
days AS (SELECT app_id, timezone('UTC', "at")::DATE AS day, count(*) AS n, sum(score) AS s
         FROM cur WHERE score IS NOT NULL AND "at" IS NOT NULL GROUP BY ALL),
cuts AS (SELECT c.app_id, c.day, (sum(d.n) FILTER (d.day < c.day))::BIGINT AS n_earlier,
                (sum(d.n) FILTER (d.day >= c.day))::BIGINT AS n_later,
                sum(d.s) FILTER (d.day < c.day) AS earlier, sum(d.s) FILTER (d.day >= c.day) AS later
         FROM days c JOIN days d USING (app_id) GROUP BY ALL),
valued AS (SELECT *, (later * n_earlier - earlier * n_later)::DOUBLE ** 2 / n_earlier / n_later AS value
           FROM cuts WHERE n_earlier > 0),
best AS (SELECT *, max(value) OVER (PARTITION BY app_id) AS most FROM valued)
SELECT app_id, day AS turning_day, n_earlier, earlier / n_earlier AS mean_earlier, n_later, later / n_later AS mean_later
FROM best WHERE value > 0 AND value >= most * (1 - 1e-9)
QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY day) = 1"""

# Every month looks at all records fetched before its end.
RATING_AS_KNOWN_BY_MONTH = """WITH months AS (
  SELECT unnest(generate_series(date_trunc('month', min(timezone('UTC', fetched_at))),
                                date_trunc('month', max(timezone('UTC', fetched_at))), INTERVAL 1 MONTH)) AS m
  FROM store_reviews),
state AS (
  SELECT m, r.*, min(timezone('UTC', fetched_at)) OVER (PARTITION BY m, review_id) AS first_fetch
  FROM months JOIN store_reviews r ON timezone('UTC', fetched_at) < m + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (
    PARTITION BY m, review_id
    ORDER BY fetched_at DESC, thumbs_up_count DESC NULLS LAST, "at" DESC NULLS LAST, content ASC NULLS FIRST,
             app_id, language, country, fetch_rank, score, app_version) = 1)
SELECT s.app_id, strftime(s.m, '%Y-%m') AS month, count(*) AS n_reviews, avg(s.score) AS mean_score,
       count(*) FILTER (s.first_fetch >= s.m) AS n_new,
       count(*) FILTER (b.review_id IS NOT NULL AND b.score IS DISTINCT FROM s.score) AS n_rescored
FROM state s LEFT JOIN state b ON b.review_id = s.review_id AND b.m = s.m - INTERVAL 1 MONTH
GROUP BY s.app_id, s.m"""

EMERGING_COMPLAINTS = "WITH " + PREPARED + """,
low AS (SELECT p.app_id, p.review_id, date_trunc('quarter', timezone('UTC', c."at")) AS q,
               list_distinct(regexp_extract_all(lower(filtered_nouns_str), '[\\p{L}\\p{N}_]{2,}')) AS terms
        FROM prepared p JOIN cur c USING (review_id) WHERE p.label = 0 AND c."at" IS NOT NULL),
quarters AS (SELECT DISTINCT app_id, q FROM low),
sizes AS (SELECT k.app_id, k.q, count(*) FILTER (l.q = k.q) AS n, count(*) FILTER (l.q < k.q) AS n_before
          FROM quarters k JOIN low l USING (app_id) GROUP BY ALL),
used AS (SELECT app_id, q, unnest(terms) AS term FROM low),
counts AS (SELECT k.app_id, k.q, u.term, count(*) FILTER (u.q = k.q) AS has, count(*) FILTER (u.q < k.q) AS had
           FROM quarters k JOIN used u USING (app_id) GROUP BY ALL)
SELECT app_id, strftime(q, '%Y') || 'Q' || quarter(q) AS quarter,
       (row_number() OVER (PARTITION BY app_id, q ORDER BY has * n_before - had * n DESC, term))::INT AS rank,
       term, has / n AS share, had / n_before AS earlier_share
FROM counts JOIN sizes USING (app_id, q) WHERE n_before > 0 AND has * n_before > had * n
QUALIFY rank <= 10"""


QUERIES = {
    "rating_histogram": RATING_HISTOGRAM,
    "average_rating_by_app": AVERAGE_RATING_BY_APP,
    "monthly_rating_trend": MONTHLY_RATING_TREND,
    "rating_by_app_version": RATING_BY_APP_VERSION,
    "most_helpful_reviews": MOST_HELPFUL_REVIEWS,
    "capped_reviews_by_relevance": CAPPED_REVIEWS_BY_RELEVANCE,
    "filter_reviews_by_score": FILTER_REVIEWS_BY_SCORE,
    "first_review_snippets": FIRST_REVIEW_SNIPPETS,
    "blank_non_hangul": BLANK_NON_HANGUL,
    "drop_incomplete_reviews": DROP_INCOMPLETE_REVIEWS,
    "dedupe_review_content": DEDUPE_REVIEW_CONTENT,
    "dense_review_ids": DENSE_REVIEW_IDS,
    "seeded_split": SEEDED_SPLIT,
    "content_term_counts": CONTENT_TERM_COUNTS,
    "nouns_from_tags": NOUNS_FROM_TAGS,
    "ranked_noun_counts": RANKED_NOUN_COUNTS,
    "term_counts_by_band": TERM_COUNTS_BY_BAND,
    "stopword_set": STOPWORD_SET,
    "stopword_candidates": STOPWORD_CANDIDATES,
    "neural_sentiment_report": NEURAL_SENTIMENT_REPORT,
    "precision_recall_f1": PRECISION_RECALL_F1,
    "roc_auc": ROC_AUC,
    "attach_predictions": ATTACH_PREDICTIONS,
    "neural_corrected_rating": NEURAL_CORRECTED_RATING,
    "top_repeated_texts_by_sentiment": TOP_REPEATED_TEXTS_BY_SENTIMENT,
    "top_terms_by_sentiment": TOP_TERMS_BY_SENTIMENT,
    "prepare_training_reviews": PREPARE_TRAINING_REVIEWS,
    "read_prepared_reviews": READ_PREPARED_REVIEWS,
    "build_vocabulary": BUILD_VOCABULARY,
    "count_vectors": COUNT_VECTORS,
    "count_vector_totals": COUNT_VECTOR_TOTALS,
    "idf_weights": IDF_WEIGHTS,
    "tfidf_weights": TFIDF_WEIGHTS,
    "index_labels": INDEX_LABELS,
    "exact_split": EXACT_SPLIT,
    "polarity_lexicon": POLARITY_LEXICON,
    "polarity_counts": POLARITY_COUNTS,
    "flag_contradictions": FLAG_CONTRADICTIONS,
    "flag_by_presence": FLAG_BY_PRESENCE,
    "contradiction_examples": CONTRADICTION_EXAMPLES,
    "remove_contradictions": REMOVE_CONTRADICTIONS,
    "corrected_rating": CORRECTED_RATING,
    "presence_corrected_rating": PRESENCE_CORRECTED_RATING,
    "contradiction_rate_by_month": CONTRADICTION_RATE_BY_MONTH,
    "encode_reviews": ENCODE_REVIEWS,
    "app_targets": APP_TARGETS,
    "ingest_store_reviews": INGEST_STORE_REVIEWS,
    "validate_store_records": VALIDATE_STORE_RECORDS,
    "four_field_lines": FOUR_FIELD_LINES,
    "reviews_from_pages": REVIEWS_FROM_PAGES,
    "version_rating_change": VERSION_RATING_CHANGE,
    "helpful_weighted_rating": HELPFUL_WEIGHTED_RATING,
    "corrected_rating_by_country": CORRECTED_RATING_BY_COUNTRY,
    "rating_turning_points": RATING_TURNING_POINTS,
    "rating_as_known_by_month": RATING_AS_KNOWN_BY_MONTH,
    "emerging_complaints": EMERGING_COMPLAINTS,
}
