"""Plain-SQL statements of what several jobs return, for cross-checking them
with an independent engine (DuckDB) over the same tables registered as views.

Shared pieces are spelled out once here: the text cleaning rule, the
reproducible hash draw and de-duplicated reviews.  Whitespace follows the
Unicode White_Space property, listed explicitly because RE2 classes are ASCII.
"""

# Unicode White_Space characters as an RE2 character-class body.
WHITE_SPACE = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def clean_sql(col: str) -> str:
    """The cleaning rule: first 5000 code points, lower case, links and non-letters to spaces."""
    return (f"trim(regexp_replace(regexp_replace(lower(substr(coalesce({col}, ''), 1, 5000)), "
            f"'http[^{WHITE_SPACE}]+', ' ', 'g'), '[^a-z]+', ' ', 'g'))")


def u_sql(salt: str, col: str = "review_id") -> str:
    """The reproducible draw in [0, 1): first 8 hex digits of md5('<salt>:42:<id>') over 2^32."""
    return f"(('0x' || substr(md5('{salt}:42:' || CAST({col} AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0)"


def split_sql(col: str = "review_id") -> str:
    u = u_sql("split", col)
    return f"CASE WHEN {u} < 0.7 THEN 'train' WHEN {u} < 0.85 THEN 'val' ELSE 'test' END"


DEDUP_REVIEWS = "SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id) = 1"

VALID_REVIEWS = f"""
SELECT r.*, {clean_sql('reviewText')} AS clean_text, {split_sql()} AS split
FROM ({DEDUP_REVIEWS}) r
WHERE reviewText IS NOT NULL AND overall IS NOT NULL AND length({clean_sql('reviewText')}) > 0
"""

CLEAN_TEXT = f"SELECT review_id, {clean_sql('reviewText')} AS clean_text FROM ({DEDUP_REVIEWS})"

TEXT_FEATURES = f"""
WITH r AS (SELECT review_id, coalesce(reviewText, '') AS t FROM ({DEDUP_REVIEWS}))
SELECT review_id,
  CAST(length(t) AS INTEGER) AS text_len,
  CAST(len(regexp_extract_all(t, '[^{WHITE_SPACE}]+')) AS INTEGER) AS word_count,
  CAST((length(lower(t)) - length(replace(lower(t), 'kindle', ''))) / 6 AS INTEGER) AS kindle_freq,
  CAST(length(t) - length(replace(t, '!', '')) AS INTEGER) AS exclamation_count,
  CAST(length(t) - length(replace(t, '?', '')) AS INTEGER) AS question_count,
  length(regexp_replace(t, '[^\\p{{Lu}}]', '', 'g')) / greatest(length(t), 1) AS caps_ratio,
  length(t) / greatest(len(regexp_extract_all(t, '[^{WHITE_SPACE}]+')), 1) AS avg_word_length
FROM r
"""

FILTER_VALID = f"SELECT review_id, overall, clean_text FROM ({VALID_REVIEWS})"

RANDOM_SPLIT = f"SELECT review_id, split FROM ({VALID_REVIEWS})"

CAP_PER_CLASS = f"""
SELECT review_id, overall FROM ({VALID_REVIEWS})
QUALIFY row_number() OVER (PARTITION BY overall ORDER BY {u_sql('sample')}, review_id) <= 100
"""

STRATIFIED_SPLIT = f"""
WITH v AS (
  SELECT review_id, overall,
         row_number() OVER (PARTITION BY overall ORDER BY {u_sql('strat')}, review_id) AS r,
         count(*) OVER (PARTITION BY overall) AS n
  FROM ({VALID_REVIEWS})),
c AS (SELECT *, ceil(0.15 * n) AS t FROM v)
SELECT review_id,
       CASE WHEN r <= t THEN 'test' WHEN r <= t + ceil(0.17647 * (n - t)) THEN 'val' ELSE 'train' END AS split
FROM c
"""

STRATIFIED_FOLDS = f"""
SELECT review_id, overall,
       CAST((row_number() OVER (PARTITION BY overall ORDER BY {u_sql('fold')}, review_id) - 1) % 5 AS INTEGER) AS fold
FROM ({VALID_REVIEWS}) WHERE split = 'train'
"""

UNION_SPLITS = f"SELECT review_id, overall, split FROM ({VALID_REVIEWS}) WHERE split IN ('train', 'val')"

SAMPLE_ROWS = f"""
SELECT review_id, coalesce(reviewText, '') AS reviewText FROM ({DEDUP_REVIEWS})
ORDER BY {u_sql('spot')}, review_id LIMIT 5
"""

USER_STATS = f"""
SELECT reviewerID, avg(length(clean_text)) AS user_avg_len, count(*) AS user_review_count
FROM ({VALID_REVIEWS}) WHERE split = 'train' AND reviewerID IS NOT NULL GROUP BY reviewerID
"""

ITEM_STATS = f"""
SELECT asin, avg(length(clean_text)) AS item_avg_len, count(*) AS item_review_count
FROM ({VALID_REVIEWS}) WHERE split = 'train' AND asin IS NOT NULL GROUP BY asin
"""

ATTACH_ENTITY_STATS = f"""
WITH v AS ({VALID_REVIEWS}),
u AS (SELECT reviewerID, avg(length(clean_text)) AS user_avg_len, count(*) AS user_review_count
      FROM v WHERE split = 'train' AND reviewerID IS NOT NULL GROUP BY reviewerID),
i AS (SELECT asin, avg(length(clean_text)) AS item_avg_len, count(*) AS item_review_count
      FROM v WHERE split = 'train' AND asin IS NOT NULL GROUP BY asin)
SELECT v.review_id, v.split, u.user_avg_len, u.user_review_count, i.item_avg_len, i.item_review_count
FROM v LEFT JOIN u ON v.reviewerID = u.reviewerID LEFT JOIN i ON v.asin = i.asin
"""

LABEL_DISTRIBUTION = f"""
WITH v AS (SELECT split, overall FROM ({VALID_REVIEWS})
           UNION ALL SELECT 'all' AS split, overall FROM ({VALID_REVIEWS})),
c AS (SELECT split, overall, count(*) AS n FROM v GROUP BY split, overall)
SELECT split, overall, n, n / sum(n) OVER (PARTITION BY split) AS share FROM c
"""

STAGE_COUNTS = f"""
WITH v AS ({VALID_REVIEWS}),
capped AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY overall ORDER BY {u_sql('sample')}, review_id) <= 100)
SELECT 'read' AS stage, count(*) AS n FROM reviews
UNION ALL SELECT 'lines', count(DISTINCT review_id) FROM reviews
UNION ALL SELECT 'valid', count(*) FROM v
UNION ALL SELECT 'capped', count(*) FROM capped
UNION ALL SELECT s.stage, count(c.review_id) FROM (VALUES ('train'), ('val'), ('test')) s(stage)
          LEFT JOIN capped c ON c.split = s.stage GROUP BY s.stage
"""

SELECT_MODEL_COLUMNS = f"""
SELECT review_id, reviewText, CAST(overall AS INTEGER) AS overall FROM ({DEDUP_REVIEWS})
WHERE reviewText IS NOT NULL AND overall IS NOT NULL
"""

CHECK_REQUIRED = """
WITH t AS (SELECT count(*) AS rows, count(*) - count(reviewText) AS nt, count(*) - count(overall) AS no FROM reviews)
SELECT 'empty_table' AS "check", NULL AS "column", 'error' AS severity, 0 AS n FROM t WHERE rows = 0
UNION ALL SELECT 'nulls', 'reviewText', 'error', nt FROM t WHERE rows > 0 AND nt > 0
UNION ALL SELECT 'nulls', 'overall', 'error', no FROM t WHERE rows > 0 AND no > 0
"""

CHECK_TEXT = f"""
WITH t AS (SELECT
  count(*) FILTER (WHERE reviewText IS NULL OR reviewText = '' OR reviewText = 'nan') AS a,
  count(*) FILTER (WHERE reviewText IS NOT NULL AND length(regexp_replace(reviewText, '[{WHITE_SPACE}]', '', 'g')) = 0) AS b,
  count(*) FILTER (WHERE reviewText IS NOT NULL AND length(reviewText) < 1) AS c,
  count(*) FILTER (WHERE length(reviewText) > 100000) AS d FROM reviews)
SELECT * FROM (
  SELECT 'null_or_empty' AS "check", 'reviewText' AS "column", 'error' AS severity, a AS n FROM t
  UNION ALL SELECT 'blank', 'reviewText', 'error', b FROM t
  UNION ALL SELECT 'too_short', 'reviewText', 'warning', c FROM t
  UNION ALL SELECT 'too_long', 'reviewText', 'warning', d FROM t) WHERE n > 0
"""

COUNT_DUPLICATES = """
SELECT 'repeated_lines' AS "check", NULL AS "column", 'warning' AS severity,
       (SELECT count(*) FROM reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) AS n
UNION ALL
SELECT 'duplicate_rows', NULL, 'warning',
       (SELECT count(*) FROM reviews) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (review_id) FROM reviews))
"""

# Per-class counts of a predictions table grouped by version and split.
_CLASS_COUNTS = """
WITH p AS (SELECT version_id, split, label, prediction FROM eval_predictions),
cls AS (SELECT version_id, split, label AS c FROM p UNION SELECT version_id, split, prediction FROM p),
k AS (SELECT cls.version_id, cls.split, cls.c,
             (SELECT count(*) FROM p WHERE p.version_id = cls.version_id AND p.split = cls.split AND p.label = cls.c) AS support,
             (SELECT count(*) FROM p WHERE p.version_id = cls.version_id AND p.split = cls.split AND p.prediction = cls.c) AS predicted,
             (SELECT count(*) FROM p WHERE p.version_id = cls.version_id AND p.split = cls.split AND p.label = cls.c AND p.prediction = cls.c) AS tp
      FROM cls),
s AS (SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS pr,
                CASE WHEN support > 0 THEN tp / support ELSE 0 END AS rc FROM k),
f AS (SELECT *, CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END AS f1 FROM s)
"""

CLASSIFICATION_METRICS = _CLASS_COUNTS + """
SELECT version_id, split, sum(support) AS n, sum(tp) / sum(support) AS accuracy, avg(f1) AS macro_f1,
       sum(f1 * support) / sum(support) AS weighted_f1
FROM f GROUP BY version_id, split
"""

CLASS_REPORT = _CLASS_COUNTS + """
SELECT version_id, split, CAST(c AS VARCHAR) AS class, pr AS precision, rc AS recall, f1, support FROM f
UNION ALL SELECT version_id, split, 'macro avg', avg(pr), avg(rc), avg(f1), sum(support) FROM f GROUP BY version_id, split
UNION ALL SELECT version_id, split, 'weighted avg', sum(pr * support) / sum(support), sum(rc * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM f GROUP BY version_id, split
"""

CONFUSION_MATRIX = """
WITH p AS (SELECT version_id, split, label, prediction FROM eval_predictions),
cls AS (SELECT version_id, split, label AS c FROM p UNION SELECT version_id, split, prediction FROM p)
SELECT a.version_id, a.split, a.c AS label, b.c AS prediction,
       (SELECT count(*) FROM p WHERE p.version_id = a.version_id AND p.split = a.split
                                 AND p.label = a.c AND p.prediction = b.c) AS n
FROM cls a JOIN cls b ON a.version_id = b.version_id AND a.split = b.split
"""

MISCLASSIFIED = f"""
SELECT e.version_id, e.review_id, e.label, e.prediction, r.reviewText
FROM (SELECT * FROM eval_predictions WHERE split = 'test' AND label <> prediction
      QUALIFY row_number() OVER (PARTITION BY version_id ORDER BY review_id) <= 200) e
LEFT JOIN ({DEDUP_REVIEWS}) r ON r.review_id = e.review_id
"""


def minute(col: str = "ts", seconds: int = 60) -> str:
    micros = seconds * 1_000_000
    return f"make_timestamp(CAST(floor(epoch_us({col}) / {micros}) * {micros} AS BIGINT))"


_EVENTS = "SELECT * FROM request_log QUALIFY row_number() OVER (PARTITION BY event_id) = 1"

REQUEST_COUNTS = f"""
SELECT {minute()} AS window_start, method, endpoint, status, count(*) AS n
FROM ({_EVENTS}) GROUP BY ALL
"""

THROUGHPUT = f"""
SELECT {minute()} AS window_start, endpoint, count(*) / 60.0 AS rps FROM ({_EVENTS}) GROUP BY ALL
UNION ALL SELECT {minute()}, '*', count(*) / 60.0 FROM ({_EVENTS}) GROUP BY 1
"""

# Each event lies in the five 5-minute windows starting at its minute and the four before.
_SLID = f"""
SELECT e.*, {minute()} - INTERVAL (k) MINUTE AS window_start
FROM ({_EVENTS}) e, range(0, 5) t(k)
"""

ERROR_MIX = f"""
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, error_type, count(*) / 300.0 AS per_second
FROM ({_SLID}) WHERE error_type IS NOT NULL GROUP BY ALL
"""

PREDICTION_MIX = f"""
SELECT {minute()} AS window_start, model_name, label, count(*) AS n FROM prediction_log GROUP BY ALL
"""

_RUN_WINNERS = """
WITH e AS (SELECT * FROM task_runs QUALIFY row_number() OVER (PARTITION BY log_id) = 1),
w AS (SELECT *, min(logged_at) OVER (PARTITION BY dag_id, task_id, execution_date) AS first_logged_at FROM e
      QUALIFY row_number() OVER (PARTITION BY dag_id, task_id, execution_date ORDER BY logged_at DESC, log_id DESC) = 1)
"""

UPSERT_RUN_LOG = _RUN_WINNERS + """
SELECT dag_id, task_id, execution_date, CAST(coalesce(duration_sec, 0) AS DECIMAL(10,2)) AS duration_sec,
       coalesce(status, 'success') AS status, first_logged_at, logged_at AS updated_at FROM w
"""

TASK_DURATION_STATS = _RUN_WINNERS + """
SELECT dag_id, task_id, count(*) AS runs,
       count(*) FILTER (WHERE coalesce(status, 'success') = 'success') AS succeeded,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       avg(CAST(coalesce(duration_sec, 0) AS DOUBLE)) AS mean_duration,
       CAST(max(coalesce(duration_sec, 0)) AS DECIMAL(10,2)) AS max_duration, max(execution_date) AS last_execution
FROM w GROUP BY dag_id, task_id
"""

SELECT_BEST = """
WITH w AS (SELECT * FROM trials WHERE state = 'COMPLETE' AND value IS NOT NULL AND NOT isnan(value)
           ORDER BY value DESC, started_at, trial_id LIMIT 1),
i AS (SELECT * FROM model_versions WHERE stage = 'Production' ORDER BY registered_at DESC, version_id DESC LIMIT 1)
SELECT w.trial_id, w.study, w.model_kind, w.value, i.version_id AS incumbent_version_id,
       i.val_macro_f1 AS incumbent_value,
       (i.version_id IS NULL OR i.val_macro_f1 IS NULL OR isnan(i.val_macro_f1) OR w.value > i.val_macro_f1) AS "replace"
FROM w LEFT JOIN i ON true
"""

TOP_TRIALS = """
WITH w AS (SELECT study FROM trials WHERE state = 'COMPLETE' AND value IS NOT NULL AND NOT isnan(value)
           ORDER BY value DESC, started_at, trial_id LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY value DESC, number) AS INTEGER) AS rank, study, number, value, params
FROM trials WHERE study IN (SELECT study FROM w) AND value IS NOT NULL AND NOT isnan(value)
ORDER BY value DESC, number LIMIT 20
"""
