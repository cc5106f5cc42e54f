"""Reference SQL for the jobs, written for DuckDB over the input tables.

Each constant is one self-contained query over views named after the input
tables (``wire_docs``, ``class_pairs``, ``file_listing``, ``model_lines``,
``vector_lines``).  Tests run them with DuckDB and compare the rows with the
Spark jobs, which are written independently with DataFrame operators.  Queries
with a class pair use the task with the smallest ``task_id``.
"""

from __future__ import annotations

# The current corpus: newest non-hidden train/test read per path.
_CORPUS = r"""
corpus AS (
  SELECT doc_path, split, label, file_name, coalesce(body, '') AS text, modified_at
  FROM (
    SELECT *, regexp_extract(doc_path, '[^/]*$') AS file_name,
           row_number() OVER (PARTITION BY doc_path
                              ORDER BY modified_at DESC, ingested_at DESC, read_id DESC) AS rn
    FROM wire_docs
    WHERE split IN ('train', 'test')
  ) r
  WHERE rn = 1 AND NOT (starts_with(file_name, '.') OR starts_with(file_name, '_'))
),
docs AS (
  SELECT *,
         list_filter(regexp_split_to_array(text, '[ \t\n\r\f]+'), lambda x: x <> '') AS toks,
         len(regexp_extract_all(text, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+')) AS n_lines
  FROM corpus
)"""

# The default class pair and its training and test documents.
_PAIR = r"""
task AS (SELECT positive AS pos, negative AS neg FROM class_pairs ORDER BY task_id LIMIT 1),
train AS (SELECT d.* FROM docs d, task WHERE d.split = 'train' AND d.label IN (task.pos, task.neg)),
test AS (SELECT d.* FROM docs d, task WHERE d.split = 'test' AND d.label IN (task.pos, task.neg)),
class_terms AS (
  SELECT label, term, count(*)::BIGINT AS n
  FROM (SELECT label, unnest(toks) AS term FROM train) GROUP BY label, term
),
wide AS (
  SELECT term,
         sum(CASE WHEN label = task.pos THEN n ELSE 0 END)::BIGINT AS n_pos,
         sum(CASE WHEN label = task.neg THEN n ELSE 0 END)::BIGINT AS n_neg
  FROM class_terms, task GROUP BY term
),
stats AS (
  SELECT
    (SELECT count(*) FROM train, task WHERE label = task.pos)::DOUBLE AS d_pos,
    (SELECT count(*) FROM train, task WHERE label = task.neg)::DOUBLE AS d_neg,
    (SELECT coalesce(sum(n_pos), 0) FROM wide)::DOUBLE AS tok_pos,
    (SELECT coalesce(sum(n_neg), 0) FROM wide)::DOUBLE AS tok_neg,
    (SELECT coalesce(sum(n_lines), 0) FROM train, task WHERE label = task.pos)::DOUBLE AS lin_pos,
    (SELECT coalesce(sum(n_lines), 0) FROM train, task WHERE label = task.neg)::DOUBLE AS lin_neg,
    (SELECT count(*) FROM wide)::DOUBLE AS v
),
doc_terms AS (
  SELECT doc_path, label, term, count(*)::BIGINT AS tf
  FROM (SELECT doc_path, label, unnest(toks) AS term FROM test) GROUP BY doc_path, label, term
),
parts AS (
  SELECT t.doc_path, t.label,
         coalesce(sum(dt.tf), 0) AS n_tokens,
         coalesce(sum(dt.tf * (ln(coalesce(w.n_pos, 0) + 1) - ln(coalesce(w.n_neg, 0) + 1))), 0) AS s,
         coalesce(sum(dt.tf * (ln(CASE WHEN coalesce(w.n_neg, 0) > 0 THEN w.n_pos ELSE 0 END + 1)
                               - ln(coalesce(w.n_neg, 0) + 1))), 0) AS s_masked
  FROM test t
  LEFT JOIN doc_terms dt ON dt.doc_path = t.doc_path
  LEFT JOIN wide w ON w.term = dt.term
  GROUP BY t.doc_path, t.label
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


_METRICS = r"""
SELECT tp, fp, tn, fn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN tp + fp > 0 AND tp + fn > 0 AND tp > 0
            THEN 2 * (tp / (tp + fp)) * (tp / (tp + fn)) / ((tp / (tp + fp)) + (tp / (tp + fn))) END AS f1,
       CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) END AS accuracy
FROM (
  SELECT count(*) FILTER (WHERE p.label = task.pos AND p.predicted = task.pos)::BIGINT AS tp,
         count(*) FILTER (WHERE p.label = task.neg AND p.predicted = task.pos)::BIGINT AS fp,
         count(*) FILTER (WHERE p.label = task.neg AND p.predicted = task.neg)::BIGINT AS tn,
         count(*) FILTER (WHERE p.label = task.pos AND p.predicted = task.neg)::BIGINT AS fn
  FROM predictions p, task
)"""

CORPUS_SCAN_SQL = _with(_CORPUS) + "SELECT doc_path, split, label, file_name, text, modified_at FROM corpus"

DOCUMENT_LENGTHS_SQL = _with(_CORPUS) + """
SELECT doc_path, split, label, len(toks)::BIGINT AS n_tokens,
       len(list_distinct(toks))::BIGINT AS n_terms, n_lines::BIGINT AS n_lines
FROM docs"""

LINE_SCAN_SQL = _with(_CORPUS) + r"""
SELECT doc_path, (i)::INTEGER AS line_no, regexp_replace(ls[i], '(\r\n|\r|\n)$', '') AS line
FROM (SELECT doc_path, regexp_extract_all(text, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+') AS ls FROM corpus) c,
     range(1, len(ls) + 1) AS r(i)"""

WORD_COUNT_SQL = _with(_CORPUS) + """
SELECT term, count(*)::BIGINT AS n FROM (SELECT unnest(toks) AS term FROM docs) GROUP BY term"""

CLASS_TERM_COUNTS_ALL_SQL = _with(_CORPUS) + """
SELECT label, term, count(*)::BIGINT AS n
FROM (SELECT label, unnest(toks) AS term FROM docs WHERE split = 'train') GROUP BY label, term"""

CLASS_DOC_COUNTS_SQL = _with(_CORPUS) + """
SELECT label, count(*)::BIGINT AS n_docs, count(*) FILTER (WHERE len(toks) = 0)::BIGINT AS n_empty
FROM docs WHERE split = 'train' GROUP BY label"""

TRAIN_MODEL_SQL = _with(_CORPUS, _PAIR) + "SELECT label, term, n FROM class_terms"

VOCABULARY_SQL = _with(_CORPUS, _PAIR) + "SELECT term, (n_pos + n_neg)::BIGINT AS n FROM wide"

VOCABULARY_SIZE_SQL = _with(_CORPUS, _PAIR) + "SELECT count(*)::BIGINT AS vocab_size FROM wide"

CLASS_MASS_SQL = _with(_CORPUS, _PAIR) + """
SELECT l.label, coalesce(sum(len(t.toks)), 0)::BIGINT AS n_tokens,
       coalesce(sum(t.n_lines), 0)::BIGINT AS n_lines
FROM (SELECT pos AS label FROM task UNION ALL SELECT neg FROM task) l
LEFT JOIN train t ON t.label = l.label GROUP BY l.label"""

CORPUS_STATISTICS_SQL = _with(_CORPUS, _PAIR) + """
SELECT l.label,
       (SELECT count(*) FROM train t WHERE t.label = l.label)::BIGINT AS n_docs,
       (SELECT coalesce(sum(len(toks)), 0) FROM train t WHERE t.label = l.label)::BIGINT AS n_tokens,
       (SELECT coalesce(sum(n_lines), 0) FROM train t WHERE t.label = l.label)::BIGINT AS n_lines,
       (SELECT count(*) FROM class_terms c WHERE c.label = l.label)::BIGINT AS n_terms,
       (SELECT count(*) FROM wide)::BIGINT AS vocab_size
FROM (SELECT pos AS label FROM task UNION ALL SELECT neg FROM task) l"""

PRIOR_ODDS_SQL = _with(_CORPUS, _PAIR) + """
SELECT task.pos AS positive, task.neg AS negative, d_pos::BIGINT AS n_pos, d_neg::BIGINT AS n_neg,
       ln(d_pos / d_neg) AS log_prior
FROM task, stats"""

VECTORIZE_TEST_SET_SQL = _with(_CORPUS, _PAIR) + "SELECT doc_path, label, term, tf FROM doc_terms"

SCORE_TEST_DOCUMENTS_SQL = _with(_CORPUS, _PAIR) + """
SELECT doc_path, label, log_odds,
       CASE WHEN log_odds >= -1e-9 THEN task.pos ELSE task.neg END AS predicted
FROM (
  SELECT p.doc_path, p.label,
         ln(d_pos / d_neg) + s - n_tokens * (ln(tok_pos + v) - ln(tok_neg + v)) AS log_odds
  FROM parts p, stats
), task"""

TRAIN_AND_EVALUATE_SQL = _with(_CORPUS, _PAIR, """
predictions AS (
  SELECT p.label,
         CASE WHEN ln(d_pos / d_neg) + s - n_tokens * (ln(tok_pos + v) - ln(tok_neg + v)) >= -1e-9
              THEN task.pos ELSE task.neg END AS predicted
  FROM parts p, stats, task
)""") + _METRICS

TRAIN_AND_EVALUATE_COMPAT_SQL = _with(_CORPUS, _PAIR, """
predictions AS (
  SELECT p.label,
         CASE WHEN ln(d_pos / d_neg) + s_masked - n_tokens * (ln(lin_pos + v) - ln(lin_neg + v)) >= -1e-9
              THEN task.pos ELSE task.neg END AS predicted
  FROM parts p, stats, task
)""") + _METRICS

TERM_LIKELIHOODS_SQL = _with(_CORPUS, _PAIR) + """
SELECT task.pos AS label, term, n_pos AS n, ln((n_pos + 1) / (tok_pos + v)) AS log_p FROM wide, task, stats
UNION ALL
SELECT task.neg AS label, term, n_neg AS n, ln((n_neg + 1) / (tok_neg + v)) AS log_p FROM wide, task, stats"""

TERM_EVIDENCE_SQL = _with(_CORPUS, _PAIR) + """
SELECT dt.doc_path, dt.term, dt.tf, coalesce(w.n_pos, 0)::BIGINT AS n_pos, coalesce(w.n_neg, 0)::BIGINT AS n_neg,
       dt.tf * (ln(coalesce(w.n_pos, 0) + 1) - ln(coalesce(w.n_neg, 0) + 1)
                - ln(tok_pos + v) + ln(tok_neg + v)) AS evidence
FROM doc_terms dt LEFT JOIN wide w ON w.term = dt.term, stats"""

MASKED_TERM_LOOKUP_SQL = _with(_CORPUS, _PAIR) + """
SELECT term, n_pos, n_neg, (CASE WHEN n_neg > 0 THEN n_pos ELSE 0 END)::BIGINT AS n_pos_masked FROM wide"""

CLASS_TERM_OVERLAP_SQL = _with(_CORPUS, _PAIR) + """
SELECT count(*) FILTER (WHERE n_pos > 0 AND n_neg = 0)::BIGINT AS n_pos_only,
       count(*) FILTER (WHERE n_neg > 0 AND n_pos = 0)::BIGINT AS n_neg_only,
       count(*) FILTER (WHERE n_pos > 0 AND n_neg > 0)::BIGINT AS n_both,
       count(*)::BIGINT AS vocab_size
FROM wide"""

MODE_COMPARISON_SQL = _with(_CORPUS, _PAIR, """
modes AS (
  SELECT p.doc_path, p.label,
         ln(d_pos / d_neg) + s - n_tokens * (ln(tok_pos + v) - ln(tok_neg + v)) AS log_odds_default,
         ln(d_pos / d_neg) + s_masked - n_tokens * (ln(tok_pos + v) - ln(tok_neg + v)) AS log_odds_mask,
         ln(d_pos / d_neg) + s - n_tokens * (ln(lin_pos + v) - ln(lin_neg + v)) AS log_odds_lines,
         ln(d_pos / d_neg) + s_masked - n_tokens * (ln(lin_pos + v) - ln(lin_neg + v)) AS log_odds_compat
  FROM parts p, stats
)""") + """
SELECT doc_path, label, log_odds_default, log_odds_mask, log_odds_lines, log_odds_compat,
       CASE WHEN log_odds_default >= -1e-9 THEN pos ELSE neg END AS pred_default,
       CASE WHEN log_odds_mask >= -1e-9 THEN pos ELSE neg END AS pred_mask,
       CASE WHEN log_odds_lines >= -1e-9 THEN pos ELSE neg END AS pred_lines,
       CASE WHEN log_odds_compat >= -1e-9 THEN pos ELSE neg END AS pred_compat
FROM modes, task"""

MISCLASSIFIED_DOCUMENTS_SQL = _with(_CORPUS, _PAIR) + """
SELECT doc_path, label, predicted, log_odds, n_tokens::BIGINT AS n_tokens FROM (
  SELECT p.doc_path, p.label, p.n_tokens,
         ln(d_pos / d_neg) + s - n_tokens * (ln(tok_pos + v) - ln(tok_neg + v)) AS log_odds,
         CASE WHEN ln(d_pos / d_neg) + s - n_tokens * (ln(tok_pos + v) - ln(tok_neg + v)) >= -1e-9
              THEN task.pos ELSE task.neg END AS predicted
  FROM parts p, stats, task
) WHERE predicted <> label"""

OOV_RATES_SQL = _with(_CORPUS, _PAIR) + """
SELECT t.doc_path, t.label, len(t.toks)::BIGINT AS n_tokens,
       coalesce(sum(dt.tf) FILTER (WHERE w.term IS NULL), 0)::BIGINT AS n_oov,
       CASE WHEN len(t.toks) > 0
            THEN coalesce(sum(dt.tf) FILTER (WHERE w.term IS NULL), 0) / len(t.toks) END AS oov_share
FROM test t LEFT JOIN doc_terms dt ON dt.doc_path = t.doc_path LEFT JOIN wide w ON w.term = dt.term
GROUP BY t.doc_path, t.label, t.toks"""

MOST_INDICATIVE_TERMS_SQL = _with(_CORPUS, _PAIR, """
llr AS (
  SELECT task.pos AS label, term, n_pos AS n,
         ln((n_pos + 1) / (tok_pos + v)) - ln((n_neg + 1) / (tok_neg + v)) AS llr FROM wide, task, stats
  UNION ALL
  SELECT task.neg AS label, term, n_neg AS n,
         ln((n_neg + 1) / (tok_neg + v)) - ln((n_pos + 1) / (tok_pos + v)) AS llr FROM wide, task, stats
)""") + """
SELECT label, rank::INTEGER AS rank, term, llr, n FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY llr DESC, term ASC) AS rank FROM llr
) WHERE rank <= 20"""

PREDICTION_EXPLANATIONS_SQL = _with(_CORPUS, _PAIR, """
ev AS (
  SELECT dt.doc_path, dt.term, dt.tf,
         dt.tf * (ln(coalesce(w.n_pos, 0) + 1) - ln(coalesce(w.n_neg, 0) + 1)
                  - ln(tok_pos + v) + ln(tok_neg + v)) AS evidence
  FROM doc_terms dt LEFT JOIN wide w ON w.term = dt.term, stats
)""") + """
SELECT doc_path, rank::INTEGER AS rank, term, tf, evidence FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_path ORDER BY abs(evidence) DESC, term ASC) AS rank FROM ev
) WHERE rank <= 5"""

# Stored files: validated class counts, class totals, document vectors, listing.
_STORED = r"""
count_lines AS (
  SELECT file_path, line_no, line, split_part(file_path, '/', 2) AS label,
         regexp_full_match(line, '[^\t]+\t[0-9]{1,19}')
           AND TRY_CAST(split_part(line, chr(9), 2) AS BIGINT) IS NOT NULL AS ok,
         split_part(line, chr(9), 1) AS term,
         TRY_CAST(split_part(line, chr(9), 2) AS BIGINT) AS n
  FROM model_lines
  WHERE len(string_split(file_path, '/')) = 3 AND split_part(file_path, '/', 1) = 'output'
    AND split_part(file_path, '/', 2) NOT IN ('TOTAL', 'test', 'vocabulary')
),
count_file_terms AS (
  SELECT file_path, label, term, min(n) AS n_min, max(n) AS n_max FROM count_lines WHERE ok
  GROUP BY file_path, label, term
),
stored_counts AS (
  SELECT label, term, sum(n_min)::BIGINT AS n FROM count_file_terms WHERE n_min = n_max GROUP BY label, term
),
vec_lines AS (
  SELECT file_path, line_no, line, split_part(file_path, '/', 3) AS label,
         split_part(file_path, '/', 4) AS doc_file,
         regexp_full_match(line, '[^\t]+\t[0-9]{1,19}')
           AND TRY_CAST(split_part(line, chr(9), 2) AS BIGINT) IS NOT NULL AS ok,
         split_part(line, chr(9), 1) AS term,
         TRY_CAST(split_part(line, chr(9), 2) AS BIGINT) AS tf
  FROM vector_lines
  WHERE len(string_split(file_path, '/')) = 5 AND split_part(file_path, '/', 1) = 'output'
    AND split_part(file_path, '/', 2) = 'test'
),
vec_file_terms AS (
  SELECT file_path, label, doc_file, term, min(tf) AS n_min, max(tf) AS n_max FROM vec_lines WHERE ok
  GROUP BY file_path, label, doc_file, term
),
stored_vectors AS (
  SELECT label, doc_file, term, sum(n_min)::BIGINT AS tf FROM vec_file_terms WHERE n_min = n_max
  GROUP BY label, doc_file, term
),
mass_files AS (
  SELECT file_path, split_part(file_path, '/', 3) AS label, count(*) AS n_lines,
         count(*) FILTER (WHERE regexp_full_match(line, '[0-9]{1,19}') AND TRY_CAST(line AS BIGINT) IS NOT NULL) AS n_valid,
         max(TRY_CAST(line AS BIGINT)) AS value
  FROM model_lines
  WHERE len(string_split(file_path, '/')) = 4 AND split_part(file_path, '/', 1) = 'output'
    AND split_part(file_path, '/', 2) = 'vocabulary' AND split_part(file_path, '/', 3) <> 'TOTAL'
  GROUP BY file_path, label
),
stored_mass AS (
  SELECT label, sum(value)::BIGINT AS mass, count(*)::BIGINT AS n_files FROM mass_files
  WHERE n_lines = 1 AND n_valid = 1 GROUP BY label
),
listing AS (
  SELECT doc_path, n_bytes, split_part(doc_path, '/', 2) AS split, split_part(doc_path, '/', 3) AS label
  FROM file_listing
  WHERE len(string_split(doc_path, '/')) = 4 AND split_part(doc_path, '/', 1) = 'input'
    AND NOT (starts_with(split_part(doc_path, '/', 4), '.') OR starts_with(split_part(doc_path, '/', 4), '_'))
)"""

# The stored two-class model of the default pair, scored on the stored vectors.
_STORED_PAIR = r"""
task AS (SELECT positive AS pos, negative AS neg FROM class_pairs ORDER BY task_id LIMIT 1),
wide AS (
  SELECT term,
         sum(CASE WHEN label = task.pos THEN n ELSE 0 END)::BIGINT AS n_pos,
         sum(CASE WHEN label = task.neg THEN n ELSE 0 END)::BIGINT AS n_neg
  FROM stored_counts, task WHERE label IN (task.pos, task.neg) GROUP BY term
),
stats AS (
  SELECT
    (SELECT count(*) FROM listing, task WHERE split = 'train' AND label = task.pos)::DOUBLE AS d_pos,
    (SELECT count(*) FROM listing, task WHERE split = 'train' AND label = task.neg)::DOUBLE AS d_neg,
    (SELECT coalesce(sum(n_pos), 0) FROM wide)::DOUBLE AS tok_pos,
    (SELECT coalesce(sum(n_neg), 0) FROM wide)::DOUBLE AS tok_neg,
    (SELECT sum(mass) FROM stored_mass, task WHERE label = task.pos)::DOUBLE AS lin_pos,
    (SELECT sum(mass) FROM stored_mass, task WHERE label = task.neg)::DOUBLE AS lin_neg,
    (SELECT count(*) FROM wide)::DOUBLE AS v
),
vdocs AS (SELECT DISTINCT label, doc_file FROM vec_lines, task WHERE label IN (task.pos, task.neg)),
parts AS (
  SELECT d.label, d.doc_file,
         coalesce(sum(t.tf), 0) AS n_tokens,
         coalesce(sum(t.tf * (ln(coalesce(w.n_pos, 0) + 1) - ln(coalesce(w.n_neg, 0) + 1))), 0) AS s,
         coalesce(sum(t.tf * (ln(CASE WHEN coalesce(w.n_neg, 0) > 0 THEN w.n_pos ELSE 0 END + 1)
                              - ln(coalesce(w.n_neg, 0) + 1))), 0) AS s_masked
  FROM vdocs d
  LEFT JOIN stored_vectors t ON t.label = d.label AND t.doc_file = d.doc_file
  LEFT JOIN wide w ON w.term = t.term
  GROUP BY d.label, d.doc_file
)"""

READ_STORED_COUNTS_SQL = _with(_STORED) + "SELECT label, term, n FROM stored_counts"

READ_STORED_VECTORS_SQL = _with(_STORED) + "SELECT label, doc_file, term, tf FROM stored_vectors"

READ_STORED_MASS_SQL = _with(_STORED) + "SELECT label, mass, n_files FROM stored_mass"

LISTING_DOC_COUNTS_SQL = _with(_STORED) + """
SELECT split, label, count(*)::BIGINT AS n_files, count(*) FILTER (WHERE n_bytes = 0)::BIGINT AS n_zero_byte
FROM listing GROUP BY split, label"""

EVALUATE_STORED_MODEL_SQL = _with(_STORED, _STORED_PAIR, """
predictions AS (
  SELECT p.label,
         CASE WHEN ln(d_pos / d_neg) + s - n_tokens * (ln(tok_pos + v) - ln(tok_neg + v)) >= -1e-9
              THEN task.pos ELSE task.neg END AS predicted
  FROM parts p, stats, task
)""") + _METRICS

EVALUATE_STORED_MODEL_COMPAT_SQL = _with(_STORED, _STORED_PAIR, """
predictions AS (
  SELECT p.label,
         CASE WHEN ln(d_pos / d_neg) + s_masked - n_tokens * (ln(lin_pos + v) - ln(lin_neg + v)) >= -1e-9
              THEN task.pos ELSE task.neg END AS predicted
  FROM parts p, stats, task
)""") + _METRICS

SCORE_WITH_STORED_MODEL_SQL = _with(_CORPUS, _STORED, r"""
task AS (SELECT positive AS pos, negative AS neg FROM class_pairs ORDER BY task_id LIMIT 1),
wide AS (
  SELECT term,
         sum(CASE WHEN label = task.pos THEN n ELSE 0 END)::BIGINT AS n_pos,
         sum(CASE WHEN label = task.neg THEN n ELSE 0 END)::BIGINT AS n_neg
  FROM stored_counts, task WHERE label IN (task.pos, task.neg) GROUP BY term
),
stats AS (
  SELECT
    (SELECT count(*) FROM listing, task WHERE split = 'train' AND label = task.pos)::DOUBLE AS d_pos,
    (SELECT count(*) FROM listing, task WHERE split = 'train' AND label = task.neg)::DOUBLE AS d_neg,
    (SELECT coalesce(sum(n_pos), 0) FROM wide)::DOUBLE AS tok_pos,
    (SELECT coalesce(sum(n_neg), 0) FROM wide)::DOUBLE AS tok_neg,
    (SELECT count(*) FROM wide)::DOUBLE AS v
),
test AS (SELECT d.* FROM docs d, task WHERE d.split = 'test' AND d.label IN (task.pos, task.neg)),
doc_terms AS (
  SELECT doc_path, term, count(*) AS tf FROM (SELECT doc_path, unnest(toks) AS term FROM test)
  GROUP BY doc_path, term
),
parts AS (
  SELECT t.doc_path, t.label, coalesce(sum(dt.tf), 0) AS n_tokens,
         coalesce(sum(dt.tf * (ln(coalesce(w.n_pos, 0) + 1) - ln(coalesce(w.n_neg, 0) + 1))), 0) AS s
  FROM test t LEFT JOIN doc_terms dt ON dt.doc_path = t.doc_path LEFT JOIN wide w ON w.term = dt.term
  GROUP BY t.doc_path, t.label
)""") + """
SELECT doc_path, label, log_odds, CASE WHEN log_odds >= -1e-9 THEN task.pos ELSE task.neg END AS predicted
FROM (SELECT doc_path, label, ln(d_pos / d_neg) + s - n_tokens * (ln(tok_pos + v) - ln(tok_neg + v)) AS log_odds
      FROM parts, stats), task"""

# Every class with training documents, and per-document per-class sums.
_CLASSES = r"""
train_all AS (SELECT * FROM docs WHERE split = 'train'),
test_all AS (SELECT * FROM docs WHERE split = 'test'),
ct_all AS (
  SELECT label, term, count(*)::BIGINT AS n FROM (SELECT label, unnest(toks) AS term FROM train_all)
  GROUP BY label, term
),
cls AS (SELECT label, count(*)::DOUBLE AS d FROM train_all GROUP BY label),
ctok AS (SELECT label, sum(n)::DOUBLE AS ntok, count(*)::DOUBLE AS nterms FROM ct_all GROUP BY label),
dt_all AS (
  SELECT doc_path, term, count(*)::BIGINT AS tf FROM (SELECT doc_path, unnest(toks) AS term FROM test_all)
  GROUP BY doc_path, term
),
doc_s AS (
  SELECT dt.doc_path, ct.label AS cls, sum(dt.tf * ln(ct.n + 1)) AS s
  FROM dt_all dt JOIN ct_all ct ON ct.term = dt.term GROUP BY dt.doc_path, ct.label
)"""

_MULTI = r"""
mscores AS (
  SELECT t.doc_path, t.label, c.label AS cls,
         ln(c.d / (SELECT sum(d) FROM cls)) + coalesce(s.s, 0)
           - len(t.toks) * ln(coalesce(k.ntok, 0) + (SELECT count(DISTINCT term) FROM ct_all)) AS score
  FROM test_all t CROSS JOIN cls c
  LEFT JOIN ctok k ON k.label = c.label
  LEFT JOIN doc_s s ON s.doc_path = t.doc_path AND s.cls = c.label
),
mbest AS (SELECT doc_path, label, max(score) AS best FROM mscores GROUP BY doc_path, label),
mpred AS (
  SELECT b.doc_path, b.label, min(m.cls) AS predicted, b.best AS score
  FROM mbest b JOIN mscores m ON m.doc_path = b.doc_path AND m.score >= b.best - 1e-9
  GROUP BY b.doc_path, b.label, b.best
)"""

# Scores of arbitrary (key, pos, neg) tasks over the classes, from the per-class sums.
_TASK_SCORES = r"""
pair_v AS (
  SELECT t.key, count(DISTINCT ct.term)::DOUBLE AS v
  FROM tasks t JOIN ct_all ct ON ct.label IN (t.pos, t.neg) GROUP BY t.key
),
runnable AS (
  SELECT t.key FROM tasks t
  WHERE t.pos <> t.neg AND t.pos IN (SELECT label FROM cls) AND t.neg IN (SELECT label FROM cls)
    AND (SELECT v FROM pair_v WHERE pair_v.key = t.key) > 0
),
tpred AS (
  SELECT t.key, d.label,
         CASE WHEN ln(cp.d / cn.d) + coalesce(sp.s, 0) - coalesce(sn.s, 0)
                   - len(d.toks) * (ln(coalesce(kp.ntok, 0) + pv.v) - ln(coalesce(kn.ntok, 0) + pv.v)) >= -1e-9
              THEN t.pos ELSE t.neg END AS predicted
  FROM tasks t
  JOIN runnable r ON r.key = t.key
  JOIN pair_v pv ON pv.key = t.key
  JOIN test_all d ON d.label IN (t.pos, t.neg)
  JOIN cls cp ON cp.label = t.pos JOIN cls cn ON cn.label = t.neg
  LEFT JOIN ctok kp ON kp.label = t.pos LEFT JOIN ctok kn ON kn.label = t.neg
  LEFT JOIN doc_s sp ON sp.doc_path = d.doc_path AND sp.cls = t.pos
  LEFT JOIN doc_s sn ON sn.doc_path = d.doc_path AND sn.cls = t.neg
),
tcounts AS (
  SELECT t.key, t.pos, t.neg,
         CASE WHEN t.key IN (SELECT key FROM runnable) THEN
           (SELECT count(*) FROM tpred p WHERE p.key = t.key AND p.label = t.pos AND p.predicted = t.pos) END::BIGINT AS tp,
         CASE WHEN t.key IN (SELECT key FROM runnable) THEN
           (SELECT count(*) FROM tpred p WHERE p.key = t.key AND p.label = t.neg AND p.predicted = t.pos) END::BIGINT AS fp,
         CASE WHEN t.key IN (SELECT key FROM runnable) THEN
           (SELECT count(*) FROM tpred p WHERE p.key = t.key AND p.label = t.neg AND p.predicted = t.neg) END::BIGINT AS tn,
         CASE WHEN t.key IN (SELECT key FROM runnable) THEN
           (SELECT count(*) FROM tpred p WHERE p.key = t.key AND p.label = t.pos AND p.predicted = t.neg) END::BIGINT AS fn
  FROM tasks t
)"""

_RATIOS = """
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN tp + fp > 0 AND tp + fn > 0 AND tp > 0
            THEN 2 * (tp / (tp + fp)) * (tp / (tp + fn)) / ((tp / (tp + fp)) + (tp / (tp + fn))) END AS f1"""

_ACCURACY = """,
       CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) END AS accuracy"""

MULTICLASS_PREDICT_SQL = _with(_CORPUS, _CLASSES, _MULTI) + "SELECT doc_path, label, predicted, score FROM mpred"

MULTICLASS_CONFUSION_SQL = _with(_CORPUS, _CLASSES, _MULTI) + """
SELECT label, predicted, count(*)::BIGINT AS n_docs FROM mpred GROUP BY label, predicted"""

ONE_VS_REST_METRICS_SQL = _with(_CORPUS, _CLASSES, _MULTI, """
ovr AS (
  SELECT c.cls AS label,
         (SELECT count(*) FROM mpred WHERE label = c.cls AND predicted = c.cls)::BIGINT AS tp,
         (SELECT count(*) FROM mpred WHERE label <> c.cls AND predicted = c.cls)::BIGINT AS fp,
         (SELECT count(*) FROM mpred WHERE label = c.cls AND predicted <> c.cls)::BIGINT AS fn,
         (SELECT count(*) FROM mpred WHERE label <> c.cls AND predicted <> c.cls)::BIGINT AS tn
  FROM (SELECT label AS cls FROM mpred UNION SELECT predicted FROM mpred) c
)""") + "SELECT label, tp, fp, fn, tn," + _RATIOS + " FROM ovr"

EVALUATE_ALL_PAIRS_SQL = _with(_CORPUS, _CLASSES, """
tasks AS (SELECT task_id AS key, positive AS pos, negative AS neg FROM class_pairs)""", _TASK_SCORES) + """
SELECT key AS task_id, pos AS positive, neg AS negative, tp, fp, tn, fn,""" + _RATIOS + _ACCURACY + " FROM tcounts"

ALL_CLASS_PAIRS_F1_SQL = _with(_CORPUS, _CLASSES, """
tasks AS (
  SELECT row_number() OVER (ORDER BY a.label, b.label) AS key, a.label AS pos, b.label AS neg
  FROM cls a JOIN cls b ON a.label < b.label
)""", _TASK_SCORES) + """
SELECT pos AS positive, neg AS negative, tp, fp, tn, fn,""" + _RATIOS + " FROM tcounts"

CROSS_VALIDATED_METRICS_SQL = _with(_CORPUS, r"""
task AS (SELECT positive AS pos, negative AS neg FROM class_pairs ORDER BY task_id LIMIT 1),
pd AS (
  SELECT d.*, ((row_number() OVER (ORDER BY d.doc_path) - 1) % 5)::INTEGER AS fold
  FROM docs d, task WHERE d.label IN (task.pos, task.neg)
),
folds AS (SELECT range::INTEGER AS k FROM range(5)),
fct AS (
  SELECT fold, label, term, count(*)::BIGINT AS n FROM (SELECT fold, label, unnest(toks) AS term FROM pd)
  GROUP BY fold, label, term
),
wide AS (
  SELECT f.k, c.term,
         sum(CASE WHEN c.label = task.pos THEN c.n ELSE 0 END) AS n_pos,
         sum(CASE WHEN c.label = task.neg THEN c.n ELSE 0 END) AS n_neg
  FROM folds f JOIN fct c ON c.fold <> f.k, task GROUP BY f.k, c.term
),
st AS (
  SELECT f.k,
         (SELECT count(*) FROM pd, task WHERE pd.fold <> f.k AND pd.label = task.pos)::DOUBLE AS d_pos,
         (SELECT count(*) FROM pd, task WHERE pd.fold <> f.k AND pd.label = task.neg)::DOUBLE AS d_neg,
         (SELECT count(*) FROM wide w WHERE w.k = f.k)::DOUBLE AS v,
         (SELECT coalesce(sum(n_pos), 0) FROM wide w WHERE w.k = f.k)::DOUBLE AS tok_pos,
         (SELECT coalesce(sum(n_neg), 0) FROM wide w WHERE w.k = f.k)::DOUBLE AS tok_neg
  FROM folds f
),
dt AS (
  SELECT doc_path, term, count(*)::BIGINT AS tf FROM (SELECT doc_path, unnest(toks) AS term FROM pd)
  GROUP BY doc_path, term
),
parts AS (
  SELECT p.doc_path, p.fold, p.label, coalesce(sum(dt.tf), 0) AS n_tokens,
         coalesce(sum(dt.tf * (ln(coalesce(w.n_pos, 0) + 1) - ln(coalesce(w.n_neg, 0) + 1))), 0) AS s
  FROM pd p LEFT JOIN dt ON dt.doc_path = p.doc_path LEFT JOIN wide w ON w.k = p.fold AND w.term = dt.term
  GROUP BY p.doc_path, p.fold, p.label
),
pred AS (
  SELECT parts.fold, parts.label,
         CASE WHEN ln(d_pos / d_neg) + s - n_tokens * (ln(tok_pos + v) - ln(tok_neg + v)) >= -1e-9
              THEN task.pos ELSE task.neg END AS predicted
  FROM parts JOIN st ON st.k = parts.fold, task
  WHERE st.d_pos > 0 AND st.d_neg > 0 AND st.v > 0
),
fc AS (
  SELECT st.k AS fold,
         CASE WHEN d_pos > 0 AND d_neg > 0 AND v > 0 THEN
           (SELECT count(*) FROM pred, task WHERE pred.fold = st.k AND label = task.pos AND predicted = task.pos) END::BIGINT AS tp,
         CASE WHEN d_pos > 0 AND d_neg > 0 AND v > 0 THEN
           (SELECT count(*) FROM pred, task WHERE pred.fold = st.k AND label = task.neg AND predicted = task.pos) END::BIGINT AS fp,
         CASE WHEN d_pos > 0 AND d_neg > 0 AND v > 0 THEN
           (SELECT count(*) FROM pred, task WHERE pred.fold = st.k AND label = task.neg AND predicted = task.neg) END::BIGINT AS tn,
         CASE WHEN d_pos > 0 AND d_neg > 0 AND v > 0 THEN
           (SELECT count(*) FROM pred, task WHERE pred.fold = st.k AND label = task.pos AND predicted = task.neg) END::BIGINT AS fn
  FROM st
)""") + "SELECT fold, tp, fp, tn, fn," + _RATIOS + _ACCURACY + " FROM fc"

VALIDATE_CLASS_PAIRS_SQL = _with(_CORPUS, _STORED) + """
SELECT t.task_id,
       (SELECT count(*) FROM docs WHERE split = 'train' AND label = t.positive)::BIGINT AS n_train_pos,
       (SELECT count(*) FROM docs WHERE split = 'train' AND label = t.negative)::BIGINT AS n_train_neg,
       (SELECT count(*) FROM docs WHERE split = 'test' AND label = t.positive)::BIGINT AS n_test_pos,
       (SELECT count(*) FROM docs WHERE split = 'test' AND label = t.negative)::BIGINT AS n_test_neg,
       (t.positive IN (SELECT label FROM stored_counts) AND t.negative IN (SELECT label FROM stored_counts))
         AS has_stored_model,
       (SELECT min(o.task_id) FROM class_pairs o
        WHERE o.positive = t.positive AND o.negative = t.negative AND o.task_id < t.task_id) AS repeat_of,
       (t.positive <> t.negative
        AND (SELECT count(*) FROM docs WHERE split = 'train' AND label = t.positive) >= 1
        AND (SELECT count(*) FROM docs WHERE split = 'train' AND label = t.negative) >= 1) AS runnable
FROM class_pairs t"""

DUPLICATE_DOCUMENTS_SQL = _with(_CORPUS) + """
SELECT min(doc_path) AS first_path, count(*)::BIGINT AS n_docs, count(DISTINCT label)::BIGINT AS n_labels,
       count(DISTINCT split)::BIGINT AS n_splits
FROM docs WHERE len(toks) > 0 GROUP BY text HAVING count(*) >= 2"""

SPLIT_LEAKAGE_SQL = _with(_CORPUS) + """
SELECT t.doc_path, t.label, count(*)::BIGINT AS n_train_copies,
       count(*) FILTER (WHERE r.label <> t.label)::BIGINT AS n_other_label
FROM docs t JOIN docs r ON r.text = t.text AND r.split = 'train' AND len(r.toks) > 0
WHERE t.split = 'test' AND len(t.toks) > 0
GROUP BY t.doc_path, t.label"""

CORPUS_QUALITY_REPORT_SQL = r"""
WITH rd AS (SELECT DISTINCT read_id, doc_path, split, label, body, modified_at, ingested_at FROM wire_docs),
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_path
                                 ORDER BY modified_at DESC, ingested_at DESC, read_id DESC) AS rn FROM rd
  ) WHERE rn = 1
),
per_path AS (SELECT doc_path, count(*) AS k FROM rd GROUP BY doc_path)
SELECT f.split, f.label,
       (SELECT count(*) FROM wire_docs w WHERE w.split = f.split AND w.label = f.label)::BIGINT AS n_rows,
       (SELECT count(*) FROM rd WHERE rd.split = f.split AND rd.label = f.label)::BIGINT AS n_reads,
       (SELECT count(*) FROM newest n WHERE n.split = f.split AND n.label = f.label)::BIGINT AS n_paths,
       (SELECT count(*) FROM newest n JOIN per_path p USING (doc_path)
        WHERE n.split = f.split AND n.label = f.label AND p.k >= 2)::BIGINT AS n_versioned,
       (SELECT count(*) FROM rd WHERE rd.split = f.split AND rd.label = f.label
          AND ingested_at > modified_at + INTERVAL 24 HOURS)::BIGINT AS n_late,
       (SELECT count(*) FROM newest n WHERE n.split = f.split AND n.label = f.label AND body IS NULL)::BIGINT
         AS n_null_body,
       (SELECT count(*) FROM newest n WHERE n.split = f.split AND n.label = f.label AND body IS NOT NULL
          AND len(list_filter(regexp_split_to_array(body, '[ \t\n\r\f]+'), lambda x: x <> '')) = 0)::BIGINT
         AS n_no_tokens
FROM (SELECT DISTINCT split, label FROM wire_docs) f"""

LISTING_RECONCILIATION_SQL = r"""
WITH l AS (
  SELECT doc_path, n_bytes FROM file_listing
  WHERE NOT (starts_with(regexp_extract(doc_path, '[^/]*$'), '.') OR starts_with(regexp_extract(doc_path, '[^/]*$'), '_'))
),
r AS (
  SELECT doc_path, n_bytes FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_path
                                 ORDER BY modified_at DESC, ingested_at DESC, read_id DESC) AS rn
    FROM wire_docs
    WHERE NOT (starts_with(regexp_extract(doc_path, '[^/]*$'), '.') OR starts_with(regexp_extract(doc_path, '[^/]*$'), '_'))
  ) WHERE rn = 1
)
SELECT coalesce(l.doc_path, r.doc_path) AS doc_path, l.n_bytes AS listed_bytes, r.n_bytes AS read_bytes
FROM l FULL OUTER JOIN r ON l.doc_path = r.doc_path
WHERE l.n_bytes IS NULL OR r.n_bytes IS NULL OR l.n_bytes <> r.n_bytes"""

SCORE_NEW_DOCUMENTS_SQL = _with(_CORPUS, _PAIR, r"""
unsorted AS (
  SELECT doc_path, label, list_filter(regexp_split_to_array(coalesce(body, ''), '[ \t\n\r\f]+'), lambda x: x <> '') AS toks
  FROM (
    SELECT *, regexp_extract(doc_path, '[^/]*$') AS fname,
           row_number() OVER (PARTITION BY doc_path ORDER BY modified_at DESC, ingested_at DESC, read_id DESC) AS rn
    FROM wire_docs WHERE split NOT IN ('train', 'test')
  ) WHERE rn = 1 AND NOT (starts_with(fname, '.') OR starts_with(fname, '_'))
),
udt AS (
  SELECT doc_path, term, count(*) AS tf FROM (SELECT doc_path, unnest(toks) AS term FROM unsorted)
  GROUP BY doc_path, term
),
uparts AS (
  SELECT u.doc_path, u.label, coalesce(sum(d.tf), 0) AS n_tokens,
         coalesce(sum(d.tf * (ln(coalesce(w.n_pos, 0) + 1) - ln(coalesce(w.n_neg, 0) + 1))), 0) AS s
  FROM unsorted u LEFT JOIN udt d ON d.doc_path = u.doc_path LEFT JOIN wide w ON w.term = d.term
  GROUP BY u.doc_path, u.label
)""") + """
SELECT doc_path, label, log_odds, CASE WHEN log_odds >= -1e-9 THEN task.pos ELSE task.neg END AS predicted
FROM (SELECT doc_path, label, ln(d_pos / d_neg) + s - n_tokens * (ln(tok_pos + v) - ln(tok_neg + v)) AS log_odds
      FROM uparts, stats), task"""

EXPORT_COUNTS_TSV_SQL = _with(_CORPUS, _PAIR) + """
SELECT label, row_number() OVER (PARTITION BY label ORDER BY term)::BIGINT AS line_no,
       term || chr(9) || n::VARCHAR AS line
FROM class_terms"""

EXPORT_LEGACY_LAYOUT_SQL = _with(_CORPUS, _PAIR, r"""
layout AS (
  SELECT 'output/' || label || '/part-r-00000' AS file_path, term AS k, term || chr(9) || n::VARCHAR AS line
  FROM class_terms
  UNION ALL
  SELECT 'output/TOTAL/part-r-00000', term, term || chr(9) || (n_pos + n_neg)::VARCHAR FROM wide
  UNION ALL
  SELECT 'output/vocabulary/' || task.pos || '/part-r-00000', '', lin_pos::BIGINT::VARCHAR FROM task, stats
  UNION ALL
  SELECT 'output/vocabulary/' || task.neg || '/part-r-00000', '', lin_neg::BIGINT::VARCHAR FROM task, stats
  UNION ALL
  SELECT 'output/vocabulary/TOTAL/part-r-00000', '', v::BIGINT::VARCHAR FROM stats
  UNION ALL
  SELECT 'output/test/' || t.label || '/' || t.file_name || '/part-r-00000', dt.term, dt.term || chr(9) || dt.tf::VARCHAR
  FROM doc_terms dt JOIN test t ON t.doc_path = dt.doc_path
)""") + """
SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY k)::BIGINT AS line_no, line FROM layout"""

# Quarantined stored lines without the free-text reason.
QUARANTINED_LINES_SQL = r"""
WITH kinds AS (
  SELECT file_path, line_no, line,
         CASE WHEN len(string_split(file_path, '/')) = 3 AND split_part(file_path, '/', 1) = 'output'
                   AND split_part(file_path, '/', 2) NOT IN ('test', 'vocabulary') THEN 'count'
              WHEN len(string_split(file_path, '/')) = 4 AND split_part(file_path, '/', 1) = 'output'
                   AND split_part(file_path, '/', 2) = 'vocabulary' THEN 'mass'
              ELSE 'other' END AS kind
  FROM model_lines
  UNION ALL
  SELECT file_path, line_no, line, 'count' FROM vector_lines
),
parsed AS (
  SELECT *, kind = 'count' AND regexp_full_match(line, '[^\t]+\t[0-9]{1,19}')
              AND TRY_CAST(split_part(line, chr(9), 2) AS BIGINT) IS NOT NULL AS ok_count,
         split_part(line, chr(9), 1) AS term, TRY_CAST(split_part(line, chr(9), 2) AS BIGINT) AS n
  FROM kinds
),
conflicts AS (SELECT file_path, term FROM parsed WHERE ok_count GROUP BY file_path, term HAVING min(n) <> max(n))
SELECT file_path, line_no::INTEGER AS line_no, line FROM parsed
WHERE (kind = 'count' AND NOT ok_count)
   OR (kind = 'mass' AND NOT (regexp_full_match(line, '[0-9]{1,19}') AND TRY_CAST(line AS BIGINT) IS NOT NULL))
   OR kind = 'other'
UNION ALL
SELECT p.file_path, p.line_no::INTEGER, p.line FROM parsed p JOIN conflicts c USING (file_path, term) WHERE p.ok_count"""

STORED_MODEL_PROFILE_SQL = _with(_STORED) + """
SELECT l.label,
       (SELECT count(DISTINCT file_path) FROM count_lines c WHERE c.label = l.label)::BIGINT AS n_files,
       (SELECT count(*) FROM stored_counts s WHERE s.label = l.label)::BIGINT AS n_terms,
       (SELECT coalesce(sum(n), 0) FROM stored_counts s WHERE s.label = l.label)::BIGINT AS n_tokens,
       (SELECT mass FROM stored_mass m WHERE m.label = l.label) AS mass,
       ((SELECT count(*) FROM count_lines c WHERE c.label = l.label AND NOT c.ok)
        + (SELECT count(*) FROM count_lines c JOIN count_file_terms f USING (file_path, term)
           WHERE c.label = l.label AND c.ok AND f.n_min <> f.n_max))::BIGINT AS n_bad_lines,
       (SELECT coalesce(sum(k - 1), 0) FROM (
          SELECT file_path, line, count(*) AS k FROM count_lines c WHERE c.label = l.label AND c.ok
          GROUP BY file_path, line))::BIGINT AS n_repeated_lines
FROM (SELECT label FROM count_lines UNION SELECT label FROM mass_files) l"""

# Distinct reads with their UTC modification day; a read is late after midnight UTC of day + 4.
_INTAKE = r"""
WITH r AS (SELECT DISTINCT read_id, doc_path, label, modified_at, ingested_at FROM wire_docs),
d AS (SELECT *, CAST(modified_at AS DATE) AS day,
             ingested_at > CAST(CAST(modified_at AS DATE) AS TIMESTAMPTZ) + INTERVAL 4 DAYS AS late FROM r)
"""

STREAM_DAILY_INTAKE_SQL = _INTAKE + """
SELECT day, label, count(*)::BIGINT AS n_reads, count(DISTINCT doc_path)::BIGINT AS n_paths
FROM d WHERE NOT late GROUP BY day, label"""

STREAM_LATE_READS_SQL = _INTAKE + """
SELECT read_id, doc_path, label, modified_at, ingested_at FROM d WHERE late"""

# Name of each job and its reference SQL.
BY_JOB = {
    "corpus_scan": CORPUS_SCAN_SQL,
    "ingest_corpus": CORPUS_SCAN_SQL,
    "document_lengths": DOCUMENT_LENGTHS_SQL,
    "line_scan": LINE_SCAN_SQL,
    "word_count": WORD_COUNT_SQL,
    "class_term_counts_all": CLASS_TERM_COUNTS_ALL_SQL,
    "class_doc_counts": CLASS_DOC_COUNTS_SQL,
    "train_model": TRAIN_MODEL_SQL,
    "vocabulary": VOCABULARY_SQL,
    "vocabulary_size": VOCABULARY_SIZE_SQL,
    "class_mass": CLASS_MASS_SQL,
    "corpus_statistics": CORPUS_STATISTICS_SQL,
    "prior_odds": PRIOR_ODDS_SQL,
    "vectorize_test_set": VECTORIZE_TEST_SET_SQL,
    "score_test_documents": SCORE_TEST_DOCUMENTS_SQL,
    "train_and_evaluate": TRAIN_AND_EVALUATE_SQL,
    "train_and_evaluate_compat": TRAIN_AND_EVALUATE_COMPAT_SQL,
    "term_likelihoods": TERM_LIKELIHOODS_SQL,
    "term_evidence": TERM_EVIDENCE_SQL,
    "masked_term_lookup": MASKED_TERM_LOOKUP_SQL,
    "class_term_overlap": CLASS_TERM_OVERLAP_SQL,
    "mode_comparison": MODE_COMPARISON_SQL,
    "misclassified_documents": MISCLASSIFIED_DOCUMENTS_SQL,
    "oov_rates": OOV_RATES_SQL,
    "most_indicative_terms": MOST_INDICATIVE_TERMS_SQL,
    "prediction_explanations": PREDICTION_EXPLANATIONS_SQL,
    "read_stored_counts": READ_STORED_COUNTS_SQL,
    "read_stored_vectors": READ_STORED_VECTORS_SQL,
    "read_stored_mass": READ_STORED_MASS_SQL,
    "listing_doc_counts": LISTING_DOC_COUNTS_SQL,
    "evaluate_stored_model": EVALUATE_STORED_MODEL_SQL,
    "evaluate_stored_model_compat": EVALUATE_STORED_MODEL_COMPAT_SQL,
    "score_with_stored_model": SCORE_WITH_STORED_MODEL_SQL,
    "duplicate_documents": DUPLICATE_DOCUMENTS_SQL,
    "split_leakage": SPLIT_LEAKAGE_SQL,
    "corpus_quality_report": CORPUS_QUALITY_REPORT_SQL,
    "listing_reconciliation": LISTING_RECONCILIATION_SQL,
    "upsert_corpus_versions": CORPUS_SCAN_SQL,
    "merge_model_counts": CLASS_TERM_COUNTS_ALL_SQL,
    "score_new_documents": SCORE_NEW_DOCUMENTS_SQL,
    "export_counts_tsv": EXPORT_COUNTS_TSV_SQL,
    "export_legacy_layout": EXPORT_LEGACY_LAYOUT_SQL,
    "stored_model_profile": STORED_MODEL_PROFILE_SQL,
    "resume_train_and_evaluate": TRAIN_AND_EVALUATE_SQL,
    "stream_ingest_corpus": CORPUS_SCAN_SQL,
    "stream_class_term_counts": CLASS_TERM_COUNTS_ALL_SQL,
    "stream_score_documents": SCORE_TEST_DOCUMENTS_SQL,
    "stream_daily_intake": STREAM_DAILY_INTAKE_SQL,
    "stream_late_reads": STREAM_LATE_READS_SQL,
}
