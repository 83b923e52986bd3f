"""Reference SQL for DuckDB, stating what each query returns over the same tables.

Every table is a view under its own name.  The statements spell out the rules the
Spark jobs implement (tag filter, single-space splitting, Java string hash buckets,
md5 train/test split, Naive Bayes with add-one smoothing) in plain SQL, so the two
can be compared row by row.  Timestamps are compared as UTC wall-clock values.
"""

from __future__ import annotations

# The ten excluded part-of-speech tags.
EXCLUDED = "('SF', 'SN', 'SSO', 'JKB', 'JKS', 'JKO', 'JKG', 'JX', 'EC', 'ETM')"


def kept(prefix: str = "") -> str:
    p = f"{prefix}." if prefix else ""
    return f"({p}name IS NOT NULL AND {p}type IS NOT NULL AND {p}type NOT IN {EXCLUDED})"


def split_words(t: str) -> str:
    """Trailing spaces removed, split at single spaces, empty pieces kept."""
    return f"(CASE WHEN {t} = '' THEN [''] WHEN rtrim({t}, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim({t}, ' '), ' ') END)"


WS = "[ \\t\\n\\x0B\\f\\r]"


def tokenize(t: str) -> str:
    """Lower-cased, split at each whitespace character, trailing empty words dropped."""
    low = f"lower({t})"
    trimmed = f"regexp_replace({low}, '{WS}+$', '')"
    return f"(CASE WHEN {low} = '' THEN [''] WHEN {trimmed} = '' THEN []::VARCHAR[] ELSE regexp_split_to_array({trimmed}, '{WS}') END)"


def message(v: str) -> str:
    return f"(CASE WHEN strpos({v}, chr(9)) > 0 THEN split_part({v}, chr(9), 2) END)"


def is_train(key: str, seed: int = 1100, ratio: float = 0.7) -> str:
    return f"(('0x' || substr(md5('{seed}:' || {key}), 1, 8))::BIGINT < {ratio} * 4294967296)"


def vocab(name: str, terms: str, width: int) -> str:
    """CTE ``name`` (term, bucket) over the distinct terms of CTE ``terms``: Java hash mod width."""
    units = (
        "flatten([CASE WHEN unicode(c) > 65535 THEN [55296 + ((unicode(c) - 65536) // 1024), "
        "56320 + ((unicode(c) - 65536) % 1024)] ELSE [unicode(c)] END for c in string_split(term, '')])"
    )
    h = f"CASE WHEN term = '' THEN 0 ELSE list_reduce(list_prepend(0::BIGINT, ({units})::BIGINT[]), lambda h, u: (h * 31 + u) % 4294967296) END"
    return (
        f"{name}_h AS (SELECT term, {h} AS h FROM (SELECT DISTINCT term FROM {terms})), "
        f"{name} AS (SELECT term, ((((CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) % {width}) + {width}) % {width})::INTEGER AS bucket FROM {name}_h)"
    )


TS = "timezone('UTC', {c})"


def ts(c: str) -> str:
    return TS.format(c=c)


LINES_CONTAINING_SQL = """
SELECT value, 'spam' AS class FROM message_lines WHERE contains(value, 'spam')
UNION ALL
SELECT value, 'ham' AS class FROM message_lines WHERE contains(value, 'ham')
"""

EXTRACT_MESSAGES_SQL = f"SELECT value, {message('value')} AS message FROM message_lines"

DISTINCT_LINES_SQL = f"SELECT class, value, count(*)::BIGINT AS n_copies FROM ({LINES_CONTAINING_SQL}) GROUP BY class, value"

EXCLUDE_TAGS_SQL = f"SELECT url, name, type, pos FROM post_tokens WHERE type IS NOT NULL AND type NOT IN {EXCLUDED}"

KEEP_NOUNS_SQL = "SELECT url, name, type, pos FROM post_tokens WHERE type = 'NNG'"

TOKENS_FOR_URL_SQL = (
    "SELECT name, pos FROM post_tokens WHERE url = 'https://blog.example.com/notice/1' "
    f"AND type IS NOT NULL AND type NOT IN {EXCLUDED}"
)

JOB_URLS_SQL = "SELECT job_id, url FROM blog_registry WHERE job_id IN (2, 3)"

JOB_TOKENS_SQL = "SELECT url, name, type, pos FROM post_tokens WHERE url IN (SELECT url FROM blog_registry WHERE job_id = 1)"

DISTINCT_URLS_SQL = "SELECT DISTINCT url FROM spam_tokens"

TERM_COUNTS_SQL = (
    f"SELECT name, type, count(*)::BIGINT AS count FROM spam_tokens WHERE type IS NOT NULL AND type NOT IN {EXCLUDED} GROUP BY name, type"
)

TOP_TERMS_SQL = f"""
SELECT (row_number() OVER (ORDER BY count DESC, name ASC NULLS LAST, type ASC NULLS LAST))::INTEGER AS rank, name, type, count
FROM ({TERM_COUNTS_SQL}) ORDER BY rank LIMIT 500
"""

ASSEMBLE_DOCUMENTS_SQL = f"SELECT url, string_agg(name || ' ', '' ORDER BY pos, name) AS text FROM post_tokens WHERE {kept()} GROUP BY url"

JOB_DOCUMENTS_SQL = f"""
SELECT r.job_id, r.url, d.text FROM blog_registry r JOIN ({ASSEMBLE_DOCUMENTS_SQL}) d ON r.url = d.url WHERE r.job_id = 1
"""

UNION_TOKENS_SQL = "SELECT url, name, type FROM post_tokens UNION SELECT url, name, type FROM spam_tokens"

POST_LENGTHS_SQL = f"""
SELECT url, count(*)::BIGINT AS n_rows, (count(*) FILTER (WHERE {kept()}))::BIGINT AS n_kept,
       count(DISTINCT pos)::BIGINT AS n_distinct_pos
FROM post_tokens GROUP BY url
"""

ORPHAN_REGISTRY_URLS_SQL = f"""
WITH toks AS (
  SELECT url, max(CASE WHEN {kept()} THEN 1 ELSE 0 END) AS k
  FROM (SELECT url, name, type FROM post_tokens UNION ALL SELECT url, name, type FROM spam_tokens) GROUP BY url)
SELECT DISTINCT r.job_id, r.url, CASE WHEN t.url IS NULL THEN 'no_rows' ELSE 'no_kept_tokens' END AS reason
FROM blog_registry r LEFT JOIN toks t ON r.url = t.url WHERE t.url IS NULL OR t.k = 0
"""

DUPLICATE_REGISTRATIONS_SQL = f"""
SELECT job_id, url, count(*)::BIGINT AS n_rows, {ts('min(reg_date)')} AS first_reg_date, {ts('max(reg_date)')} AS last_reg_date
FROM blog_registry GROUP BY job_id, url HAVING count(*) > 1
"""

TRAIN_SCORE_OVERLAP_SQL = """
SELECT DISTINCT a.url, b.job_id::INTEGER AS training_job
FROM blog_registry a JOIN blog_registry b ON a.url = b.url WHERE a.job_id = 3 AND b.job_id IN (1, 2)
"""

REGISTRY_SUMMARY_SQL = f"""
SELECT job_id, count(*)::BIGINT AS n_rows, count(DISTINCT url)::BIGINT AS n_urls,
       (count(*) FILTER (WHERE reg_date IS NULL))::BIGINT AS n_undated,
       {ts('min(reg_date)')} AS first_reg_date, {ts('max(reg_date)')} AS last_reg_date
FROM blog_registry GROUP BY job_id
"""

TAG_COUNTS_SQL = f"""
SELECT type, count(*)::BIGINT AS n_rows, count(DISTINCT name)::BIGINT AS n_names,
       CASE WHEN type IS NULL THEN NULL ELSE type IN {EXCLUDED} END AS excluded
FROM post_tokens GROUP BY type
"""

STRIP_BRACKETS_SQL = "SELECT job_id, url, replace(replace(url, '[', ''), ']', '') AS stripped FROM blog_registry"

SPLIT_WORDS_SQL = f"SELECT probe_id, {split_words('text')} AS words FROM probe_texts"

TOKENIZE_SENTENCES_SQL = f"SELECT sentence_id, {tokenize('sentence')} AS words FROM sentences"

HASH_PROBE_TEXTS_SQL = f"""
WITH terms AS (SELECT probe_id, unnest({split_words('text')}) AS term FROM probe_texts WHERE text IS NOT NULL),
{vocab('v', 'terms', 1000)}
SELECT probe_id, bucket, count(*)::DOUBLE AS tf FROM terms JOIN v USING (term) GROUP BY probe_id, bucket
"""

HASH_POSTS_SQL = f"""
WITH terms AS (SELECT url, unnest({split_words('name')}) AS term FROM post_tokens WHERE {kept()}),
{vocab('v', 'terms', 1000)}
SELECT url, bucket, count(*)::DOUBLE AS tf FROM terms JOIN v USING (term) GROUP BY url, bucket
"""

HASH_MESSAGES_SQL = f"""
WITH lines AS (SELECT DISTINCT value FROM message_lines WHERE length({message('value')}) > 0),
terms AS (SELECT value, unnest({split_words(message('value'))}) AS term FROM lines),
{vocab('v', 'terms', 1000)}
SELECT value, bucket, count(*)::DOUBLE AS tf FROM terms JOIN v USING (term) GROUP BY value, bucket
"""

_SENTENCE_TF = f"""
terms AS (SELECT sentence_id, label, unnest({tokenize('sentence')}) AS term FROM sentences WHERE sentence IS NOT NULL),
{vocab('v', 'terms', 20)},
tf AS (SELECT sentence_id, label, bucket, count(*)::DOUBLE AS tf FROM terms JOIN v USING (term) GROUP BY sentence_id, label, bucket),
docs AS (SELECT count(*) AS n FROM sentences WHERE sentence IS NOT NULL),
dfs AS (SELECT bucket, count(*) AS df FROM tf GROUP BY bucket),
idf AS (SELECT r.range::INTEGER AS bucket, coalesce(dfs.df, 0)::BIGINT AS df, ln((docs.n + 1.0) / (coalesce(dfs.df, 0) + 1.0)) AS idf
        FROM range(20) r CROSS JOIN docs LEFT JOIN dfs ON dfs.bucket = r.range)
"""

HASH_SENTENCES_SQL = f"WITH {_SENTENCE_TF} SELECT sentence_id, bucket, tf FROM tf"

FIT_IDF_SENTENCES_SQL = f"WITH {_SENTENCE_TF} SELECT bucket, df, idf FROM idf"

TFIDF_SENTENCES_SQL = f"WITH {_SENTENCE_TF} SELECT sentence_id, label, tf.bucket, tf, tf * idf AS tfidf FROM tf JOIN idf USING (bucket)"

PREVIEW_FEATURES_SQL = f"""
WITH {_SENTENCE_TF},
first AS (SELECT sentence_id FROM sentences WHERE sentence IS NOT NULL ORDER BY sentence_id LIMIT 3)
SELECT sentence_id, label, tf.bucket, tf * idf AS tfidf FROM tf JOIN idf USING (bucket) WHERE sentence_id IN (SELECT sentence_id FROM first)
"""

_POST_TF = f"""
terms AS (SELECT url, unnest({split_words('name')}) AS term FROM post_tokens WHERE {kept()}),
{vocab('v', 'terms', 1000)},
tf AS (SELECT url, bucket, count(*)::DOUBLE AS tf FROM terms JOIN v USING (term) GROUP BY url, bucket),
docs AS (SELECT count(DISTINCT url) AS n FROM post_tokens WHERE {kept()}),
dfs AS (SELECT bucket, count(*) AS df FROM tf GROUP BY bucket),
idf AS (SELECT r.range::INTEGER AS bucket, coalesce(dfs.df, 0)::BIGINT AS df, ln((docs.n + 1.0) / (coalesce(dfs.df, 0) + 1.0)) AS idf
        FROM range(1000) r CROSS JOIN docs LEFT JOIN dfs ON dfs.bucket = r.range)
"""

FIT_IDF_POSTS_SQL = f"WITH {_POST_TF} SELECT bucket, df, idf FROM idf"

TFIDF_POSTS_SQL = f"WITH {_POST_TF} SELECT url, tf.bucket, tf, tf * idf AS tfidf FROM tf JOIN idf USING (bucket)"

# Post examples, features and the Naive Bayes model --------------------------------------

_POST_MODEL = f"""
normal_urls AS (SELECT DISTINCT url FROM post_tokens WHERE {kept()}),
spam_urls AS (SELECT DISTINCT url FROM spam_tokens WHERE {kept()}),
examples AS (
  SELECT url, 0.0::DOUBLE AS label FROM blog_registry WHERE job_id = 1 AND url IN (SELECT url FROM normal_urls)
  UNION ALL
  SELECT url, 1.0::DOUBLE AS label FROM blog_registry WHERE job_id = 2 AND url IN (SELECT url FROM spam_urls)),
ex AS (SELECT url, label, {is_train('url')} AS is_train FROM examples),
terms AS (
  SELECT url, 0.0::DOUBLE AS label, unnest({split_words('name')}) AS term FROM post_tokens WHERE {kept()}
  UNION ALL
  SELECT url, 1.0::DOUBLE AS label, unnest({split_words('name')}) AS term FROM spam_tokens WHERE {kept()}),
{vocab('v', 'terms', 1000)},
feat AS (SELECT url, label, bucket, count(*)::DOUBLE AS tf FROM terms JOIN v USING (term) GROUP BY url, label, bucket),
train AS (SELECT url, label FROM ex WHERE is_train),
cls_n AS (SELECT lab.label, (SELECT count(*) FROM train t WHERE t.label = lab.label) AS n FROM (VALUES (0.0::DOUBLE), (1.0::DOUBLE)) lab(label)),
tot AS (SELECT count(*) AS n FROM train),
sums AS (SELECT t.label, f.bucket, sum(f.tf) AS s FROM train t JOIN feat f ON t.url = f.url AND t.label = f.label GROUP BY t.label, f.bucket),
cls_sum AS (SELECT label, sum(s) AS s FROM sums GROUP BY label),
model AS (
  SELECT c.label, r.range::INTEGER AS bucket, ln((c.n + 1.0) / (tot.n + 2.0)) AS log_prior,
         ln((coalesce(sums.s, 0) + 1.0) / (coalesce(cls_sum.s, 0) + 1000.0)) AS log_theta
  FROM cls_n c CROSS JOIN range(1000) r CROSS JOIN tot
  LEFT JOIN sums ON sums.label = c.label AND sums.bucket = r.range
  LEFT JOIN cls_sum ON cls_sum.label = c.label)
"""

POST_EXAMPLES_SQL = f"WITH {_POST_MODEL} SELECT url, label, is_train FROM ex"

CLASS_BUCKET_COUNTS_SQL = f"""
WITH {_POST_MODEL}
SELECT sums.label, sums.bucket, sums.s::BIGINT AS total, c.n::BIGINT AS n_examples
FROM sums JOIN cls_n c ON c.label = sums.label WHERE sums.s > 0
"""

TRAIN_POSTS_NB_SQL = f"WITH {_POST_MODEL} SELECT label, bucket, log_prior, log_theta FROM model"


def _post_scores(feat_cte: str, keys: list[str]) -> str:
    """Scores per document of ``feat_cte`` (keys..., bucket, tf) against ``model``; ties go to 0.0."""
    sel = ", ".join(f"f.{k} AS {k}" for k in keys)
    grp = ", ".join(f"f.{k}" for k in keys)
    out = ", ".join(keys)
    return f"""
scored AS (
  SELECT {sel},
         coalesce(sum(f.tf * m0.log_theta), 0) AS s0, coalesce(sum(f.tf * m1.log_theta), 0) AS s1
  FROM {feat_cte} f
  LEFT JOIN model m0 ON m0.label = 0.0 AND m0.bucket = f.bucket
  LEFT JOIN model m1 ON m1.label = 1.0 AND m1.bucket = f.bucket
  GROUP BY {grp}),
priors AS (SELECT max(CASE WHEN label = 0.0 THEN log_prior END) AS p0, max(CASE WHEN label = 1.0 THEN log_prior END) AS p1 FROM model),
preds AS (SELECT {out}, CASE WHEN p1 + s1 > p0 + s0 THEN 1.0 ELSE 0.0 END AS prediction FROM scored CROSS JOIN priors)
"""


POSTS_NB_CONFUSION_SQL = f"""
WITH {_POST_MODEL},
test AS (SELECT url, label FROM ex WHERE NOT is_train),
test_docs AS (SELECT DISTINCT url, label FROM test),
test_feat AS (SELECT d.url, d.label, f.bucket, f.tf FROM test_docs d LEFT JOIN feat f ON f.url = d.url AND f.label = d.label),
{_post_scores('test_feat', ['url', 'label'])},
cells AS (SELECT a.label, b.prediction FROM (VALUES (0.0::DOUBLE), (1.0::DOUBLE)) a(label), (VALUES (0.0::DOUBLE), (1.0::DOUBLE)) b(prediction))
SELECT cells.label, cells.prediction,
       (SELECT count(*) FROM test t JOIN preds p ON p.url = t.url AND p.label = t.label
        WHERE t.label = cells.label AND p.prediction = cells.prediction)::BIGINT AS n
FROM cells
"""

SCORE_POSTS_NB_SQL = f"""
WITH {_POST_MODEL},
src_terms AS (
  SELECT 'normal' AS source, url, unnest({split_words('name')}) AS term FROM post_tokens WHERE {kept()}
  UNION ALL
  SELECT 'spam' AS source, url, unnest({split_words('name')}) AS term FROM spam_tokens WHERE {kept()}),
{vocab('sv', 'src_terms', 1000)},
src_docs AS (SELECT DISTINCT 'normal' AS source, url FROM post_tokens WHERE {kept()}
             UNION SELECT DISTINCT 'spam' AS source, url FROM spam_tokens WHERE {kept()}),
src_tf AS (SELECT source, url, bucket, count(*)::DOUBLE AS tf FROM src_terms JOIN sv USING (term) GROUP BY source, url, bucket),
src_feat AS (SELECT d.source, d.url, t.bucket, t.tf FROM src_docs d LEFT JOIN src_tf t ON t.source = d.source AND t.url = d.url),
{_post_scores('src_feat', ['source', 'url'])}
SELECT source, url, prediction FROM preds
"""

# Message examples and the message Naive Bayes model -------------------------------------


def _message_model(membership: str) -> str:
    return f"""
members AS ({membership}),
ex AS (SELECT DISTINCT value, label FROM members WHERE length({message('value')}) > 0),
exs AS (SELECT value, label, {is_train('value')} AS is_train FROM ex),
train AS (SELECT value, label FROM exs WHERE is_train),
train_terms AS (SELECT value, label, unnest({split_words(message('value'))}) AS term FROM train),
{vocab('tv', 'train_terms', 1000)},
cls_n AS (SELECT label, count(*) AS n FROM train GROUP BY label),
tot AS (SELECT count(*) AS n, count(DISTINCT label) AS c FROM train),
sums AS (SELECT label, bucket, count(*) AS s FROM train_terms JOIN tv USING (term) GROUP BY label, bucket),
cls_sum AS (SELECT label, sum(s) AS s FROM sums GROUP BY label),
model AS (
  SELECT c.label, r.range::INTEGER AS bucket, ln((c.n + 1.0) / (tot.n + tot.c)) AS log_prior,
         ln((coalesce(sums.s, 0) + 1.0) / (coalesce(cls_sum.s, 0) + 1000.0)) AS log_theta
  FROM cls_n c CROSS JOIN range(1000) r CROSS JOIN tot
  LEFT JOIN sums ON sums.label = c.label AND sums.bucket = r.range
  LEFT JOIN cls_sum ON cls_sum.label = c.label)
"""


_BY_LINE = """
SELECT value, 0.0::DOUBLE AS label FROM message_lines WHERE contains(value, 'spam')
UNION ALL SELECT value, 1.0::DOUBLE AS label FROM message_lines WHERE contains(value, 'ham')
"""

_BY_FIELD = """
SELECT value, 0.0::DOUBLE AS label FROM message_lines WHERE strpos(value, chr(9)) > 0 AND split_part(value, chr(9), 1) = 'spam'
UNION ALL SELECT value, 1.0::DOUBLE AS label FROM message_lines WHERE strpos(value, chr(9)) > 0 AND split_part(value, chr(9), 1) = 'ham'
"""

SPLIT_MESSAGES_SQL = f"WITH {_message_model(_BY_LINE)} SELECT value, label, is_train FROM exs"

TRAIN_MESSAGES_NB_SQL = f"WITH {_message_model(_BY_LINE)} SELECT label, bucket, log_prior, log_theta FROM model"


def _score_docs(docs: str, key: str, text: str) -> str:
    """Best label per document (ties to the lower label) from ``model``; ``docs`` has (key, text)."""
    return f"""
d_terms AS (SELECT {key}, unnest({split_words(text)}) AS term FROM {docs} WHERE {text} IS NOT NULL),
{vocab('dv', 'd_terms', 1000)},
d_tf AS (SELECT {key}, bucket, count(*)::DOUBLE AS tf FROM d_terms JOIN dv USING (term) GROUP BY {key}, bucket),
labels AS (SELECT DISTINCT label, log_prior FROM model),
d_scores AS (
  SELECT d.{key}, l.label,
         l.log_prior + coalesce((SELECT sum(t.tf * m.log_theta) FROM d_tf t JOIN model m ON m.bucket = t.bucket
                                 WHERE t.{key} = d.{key} AND m.label = l.label), 0) AS score
  FROM {docs} d CROSS JOIN labels l WHERE d.{text} IS NOT NULL),
d_pred AS (SELECT {key}, first(label ORDER BY score DESC, label ASC) AS prediction FROM d_scores GROUP BY {key})
"""


def _classify_probes(membership: str) -> str:
    return f"""
WITH {_message_model(membership)},
{_score_docs('probe_texts', 'probe_id', 'text')}
SELECT p.probe_id, d_pred.prediction FROM probe_texts p LEFT JOIN d_pred ON d_pred.probe_id = p.probe_id
"""


CLASSIFY_MESSAGES_NB_SQL = _classify_probes(_BY_LINE)
CLASSIFY_MESSAGES_NB_BY_FIELD_SQL = _classify_probes(_BY_FIELD)

MESSAGES_NB_ACCURACY_SQL = f"""
WITH {_message_model(_BY_LINE)},
test AS (SELECT row_number() OVER () AS tid, value, label, {message('value')} AS msg FROM exs WHERE NOT is_train),
{_score_docs('test', 'tid', 'msg')}
SELECT count(*)::BIGINT AS n_test, (count(*) FILTER (WHERE d_pred.prediction = test.label))::BIGINT AS n_correct,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE d_pred.prediction = test.label)) / count(*) END AS accuracy
FROM test LEFT JOIN d_pred ON d_pred.tid = test.tid
"""

# Stopwords --------------------------------------------------------------------------

LIST_STOPWORDS_SQL = "SELECT name FROM stopwords"

ACTIVE_STOPWORDS_SQL = "SELECT name FROM stopwords WHERE del_yn = 'N'"

STOPWORD_CONFLICTS_SQL = """
SELECT name, count(*)::BIGINT AS n_rows, (count(*) FILTER (WHERE del_yn = 'N'))::BIGINT AS n_active,
       (count(*) FILTER (WHERE del_yn = 'Y'))::BIGINT AS n_deleted,
       (count(*) - count(*) FILTER (WHERE del_yn = 'N') - count(*) FILTER (WHERE del_yn = 'Y'))::BIGINT AS n_other
FROM stopwords GROUP BY name HAVING count(*) > 1
"""

STOPWORD_CANDIDATES_SQL = f"""
SELECT rank, name, type, count FROM ({TOP_TERMS_SQL}) t
WHERE NOT EXISTS (SELECT 1 FROM stopwords s WHERE s.del_yn = 'N' AND s.name = t.name)
"""

# Prediction log ---------------------------------------------------------------------

CURRENT_VERDICTS_SQL = f"""
SELECT url, model_id,
       first(result ORDER BY reg_date DESC, (result IS NOT NULL) DESC, result DESC) AS result,
       {ts('max(reg_date)')} AS reg_date, count(*)::BIGINT AS n_rows
FROM test_results GROUP BY url, model_id
"""

PREDICTION_SUMMARY_SQL = f"""
SELECT model_id, count(*)::BIGINT AS n_rows, count(DISTINCT url)::BIGINT AS n_urls,
       (count(*) FILTER (WHERE result = 1.0))::BIGINT AS n_spam, (count(*) FILTER (WHERE result = 0.0))::BIGINT AS n_normal,
       (count(*) FILTER (WHERE result IS NULL))::BIGINT AS n_null, {ts('min(reg_date)')} AS first_run, {ts('max(reg_date)')} AS last_run
FROM test_results GROUP BY model_id
"""

MODEL_DISAGREEMENTS_SQL = f"""
WITH cur AS ({CURRENT_VERDICTS_SQL})
SELECT a.url, a.model_id AS model_a, a.result AS result_a, b.model_id AS model_b, b.result AS result_b
FROM cur a JOIN cur b ON a.url = b.url AND a.model_id < b.model_id
WHERE a.result IS NOT NULL AND b.result IS NOT NULL AND a.result <> b.result
"""

SCORING_COVERAGE_SQL = """
WITH job AS (SELECT DISTINCT url FROM blog_registry WHERE job_id = 3),
logged AS (SELECT DISTINCT model_id, url FROM test_results)
SELECT model_id, (SELECT count(*) FROM job)::BIGINT AS n_job_urls,
       (count(*) FILTER (WHERE url IN (SELECT url FROM job)))::BIGINT AS n_scored,
       ((SELECT count(*) FROM job) - count(*) FILTER (WHERE url IN (SELECT url FROM job)))::BIGINT AS n_missing,
       (count(*) FILTER (WHERE url NOT IN (SELECT url FROM job)))::BIGINT AS n_foreign
FROM logged GROUP BY model_id
"""

# Registrations per job and day over the whole table; the streaming job equals it when no
# row arrives more than the allowed lateness behind the newest one.
DAILY_REGISTRATIONS_SQL = """
SELECT job_id, (timezone('UTC', reg_date))::DATE AS day, count(*)::BIGINT AS n_rows, count(DISTINCT url)::BIGINT AS n_urls
FROM blog_registry WHERE reg_date IS NOT NULL GROUP BY job_id, day
"""

# Ingestion --------------------------------------------------------------------------

INGEST_MESSAGE_LINES_SQL = f"""
SELECT split_part(value, chr(9), 1) AS label, {message('value')} AS message FROM message_lines
WHERE strpos(value, chr(9)) > 0 AND split_part(value, chr(9), 1) IN ('ham', 'spam') AND length({message('value')}) > 0
"""

INGEST_TOKEN_TABLES_SQL = """
SELECT url, name, type, pos, 'normal' AS source FROM post_tokens WHERE name IS NOT NULL AND type IS NOT NULL
UNION ALL
SELECT url, name, type, pos, 'spam' AS source FROM spam_tokens WHERE name IS NOT NULL AND type IS NOT NULL
"""

NOUN_TERM_COUNTS_SQL = "SELECT name, type, count(*)::BIGINT AS count FROM spam_tokens WHERE type = 'NNG' GROUP BY name, type"

# Nouns side by side, with the log-likelihood ratio of every pair against independent nouns.
FIND_COMPOUND_NOUNS_SQL = """
WITH nouns AS (
  SELECT DISTINCT url, pos, name FROM (SELECT * FROM post_tokens UNION ALL SELECT * FROM spam_tokens)
  WHERE type IN ('NNG', 'NNP') AND name IS NOT NULL
), pairs AS (
  SELECT l.name AS x, r.name AS y, count(*) AS o FROM nouns l JOIN nouns r ON l.url = r.url AND r.pos = l.pos + 1 GROUP BY ALL
), sums AS (
  SELECT x, y, o, (sum(o) OVER (PARTITION BY x))::DOUBLE AS a, (sum(o) OVER (PARTITION BY y))::DOUBLE AS b, (sum(o) OVER ())::DOUBLE AS t FROM pairs
), cells AS (
  SELECT *, unnest([[o, a * b], [a - o, a * (t - b)], [b - o, (t - a) * b], [t - a - b + o, (t - a) * (t - b)]]) AS cell FROM sums
), strengths AS (
  SELECT x AS first_noun, y AS second_noun, o AS n, a * b / t AS expected,
         2 * sum(CASE WHEN cell[1] > 0 THEN cell[1] * ln(cell[1] * t / cell[2]) ELSE 0 END) AS strength
  FROM cells GROUP BY x, y, o, a, b, t
)
SELECT * FROM strengths WHERE n >= 5 AND n > expected AND strength >= 10.83
"""

# For every registration as normal or spam, each model's last result up to that time.
VERDICTS_BEFORE_LABELS_SQL = """
WITH registered AS (
  SELECT row_number() OVER () AS row, url, job_id, reg_date AS registered_at FROM blog_registry WHERE job_id IN (1, 2) AND reg_date IS NOT NULL
), earlier AS (
  SELECT r.*, l.model_id, l.reg_date AS scored_at, l.result,
         row_number() OVER (PARTITION BY r.row, l.model_id ORDER BY l.reg_date DESC, l.result DESC NULLS LAST) AS place
  FROM registered r JOIN test_results l ON l.url = r.url AND l.reg_date <= r.registered_at
)
SELECT url, job_id, registered_at, model_id, scored_at, result, result = CASE job_id WHEN 2 THEN 1.0 ELSE 0.0 END AS agrees
FROM earlier WHERE place = 1
"""

# Posts joined by common phone numbers; a campaign is what a walk over such posts reaches.
FIND_SPAM_CAMPAIGNS_SQL = """
WITH RECURSIVE named AS (
  SELECT DISTINCT url, name FROM spam_tokens WHERE type = 'SN' AND regexp_full_match(name, '[0-9]{8,}')
), reached AS (
  SELECT url AS start, url FROM named
  UNION
  SELECT r.start, b.url FROM reached r JOIN named a ON a.url = r.url JOIN named b ON b.name = a.name
), owners AS (
  SELECT start AS url, min(url) AS campaign FROM reached GROUP BY start
)
SELECT o.url, o.campaign, s.n_posts, s.n_numbers, s.n_known
FROM owners o JOIN (
  SELECT campaign, count(DISTINCT o.url) AS n_posts, count(DISTINCT n.name) AS n_numbers,
         count(DISTINCT o.url) FILTER (o.url IN (SELECT url FROM blog_registry WHERE job_id = 2)) AS n_known
  FROM owners o JOIN named n ON n.url = o.url GROUP BY campaign
) s ON s.campaign = o.campaign
"""

QUERY_SQL = {
    "noun_term_counts": NOUN_TERM_COUNTS_SQL,
    "lines_containing": LINES_CONTAINING_SQL,
    "extract_messages": EXTRACT_MESSAGES_SQL,
    "distinct_lines": DISTINCT_LINES_SQL,
    "exclude_tags": EXCLUDE_TAGS_SQL,
    "keep_nouns": KEEP_NOUNS_SQL,
    "tokens_for_url": TOKENS_FOR_URL_SQL,
    "job_urls": JOB_URLS_SQL,
    "job_tokens": JOB_TOKENS_SQL,
    "distinct_urls": DISTINCT_URLS_SQL,
    "term_counts": TERM_COUNTS_SQL,
    "top_terms": TOP_TERMS_SQL,
    "assemble_documents": ASSEMBLE_DOCUMENTS_SQL,
    "job_documents": JOB_DOCUMENTS_SQL,
    "union_tokens": UNION_TOKENS_SQL,
    "post_lengths": POST_LENGTHS_SQL,
    "orphan_registry_urls": ORPHAN_REGISTRY_URLS_SQL,
    "duplicate_registrations": DUPLICATE_REGISTRATIONS_SQL,
    "train_score_overlap": TRAIN_SCORE_OVERLAP_SQL,
    "registry_summary": REGISTRY_SUMMARY_SQL,
    "tag_counts": TAG_COUNTS_SQL,
    "strip_brackets": STRIP_BRACKETS_SQL,
    "split_words": SPLIT_WORDS_SQL,
    "tokenize_sentences": TOKENIZE_SENTENCES_SQL,
    "hash_probe_texts": HASH_PROBE_TEXTS_SQL,
    "hash_posts": HASH_POSTS_SQL,
    "hash_messages": HASH_MESSAGES_SQL,
    "hash_sentences": HASH_SENTENCES_SQL,
    "fit_idf_sentences": FIT_IDF_SENTENCES_SQL,
    "preview_features": PREVIEW_FEATURES_SQL,
    "fit_idf_posts": FIT_IDF_POSTS_SQL,
    "tfidf_posts": TFIDF_POSTS_SQL,
    "tfidf_sentences": TFIDF_SENTENCES_SQL,
    "post_examples": POST_EXAMPLES_SQL,
    "split_messages": SPLIT_MESSAGES_SQL,
    "class_bucket_counts": CLASS_BUCKET_COUNTS_SQL,
    "train_posts_nb": TRAIN_POSTS_NB_SQL,
    "posts_nb_confusion": POSTS_NB_CONFUSION_SQL,
    "score_posts_nb": SCORE_POSTS_NB_SQL,
    "train_messages_nb": TRAIN_MESSAGES_NB_SQL,
    "messages_nb_accuracy": MESSAGES_NB_ACCURACY_SQL,
    "classify_messages_nb": CLASSIFY_MESSAGES_NB_SQL,
    "classify_messages_nb_by_field": CLASSIFY_MESSAGES_NB_BY_FIELD_SQL,
    "list_stopwords": LIST_STOPWORDS_SQL,
    "active_stopwords": ACTIVE_STOPWORDS_SQL,
    "stopword_conflicts": STOPWORD_CONFLICTS_SQL,
    "stopword_candidates": STOPWORD_CANDIDATES_SQL,
    "current_verdicts": CURRENT_VERDICTS_SQL,
    "prediction_summary": PREDICTION_SUMMARY_SQL,
    "model_disagreements": MODEL_DISAGREEMENTS_SQL,
    "scoring_coverage": SCORING_COVERAGE_SQL,
    "ingest_message_lines": INGEST_MESSAGE_LINES_SQL,
    "ingest_token_tables": INGEST_TOKEN_TABLES_SQL,
    "find_compound_nouns": FIND_COMPOUND_NOUNS_SQL,
    "verdicts_before_labels": VERDICTS_BEFORE_LABELS_SQL,
    "find_spam_campaigns": FIND_SPAM_CAMPAIGNS_SQL,
}
