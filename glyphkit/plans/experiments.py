"""Experiment jobs: merged epoch histories and their upserted table, best epochs, per-search
summaries, run logs (durations, collection, writing), result CSV lines (typed rows, parameters from
file names, type inference, derived metrics, leaderboards, the full report) and parameter grids
(trials, run keys, pending trials).

Each ``*_SQL`` constant states the same result in plain SQL over the input tables (registered as
views under their names); the tests compare the job with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphkit import HEADS
from glyphkit.operators import experiments as H
from glyphkit.operators.joins import rank_within
from glyphkit.plans import tables as TB
from glyphkit.session import fresh_dir
from glyphkit.sources.history import upsert_history
from glyphkit.sources.logs import format_run_log, parse_run_logs, read_written_logs, write_run_logs as write_logs
from glyphkit.sources.results import scan_results as typed_results

HISTORY_KEY = ("run_id", "epoch")


def _history(spark: SparkSession, root: str) -> DataFrame:
    return TB.table(spark, root, "epoch_history")


def _merged(spark: SparkSession, root: str) -> DataFrame:
    return H.merge_history(_history(spark, root).distinct())


# ----------------------------------------------------------------------------- histories

def merge_history(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Upsert the epoch history into a table keyed by (run_id, epoch), later ``logged_at`` winning,
    and return the table's current version."""
    table_dir = table_dir or fresh_dir(spark, "history")
    merged = upsert_history(spark, table_dir, _history(spark, root), list(HISTORY_KEY), "logged_at")
    return merged.select("run_id", "epoch", "loss", "val_loss", "lr", "logged_at")


MERGED_HISTORY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) AS rn
  FROM (SELECT DISTINCT * FROM epoch_history))
WHERE rn = 1
"""

MERGE_HISTORY_SQL = f"SELECT run_id, epoch, loss, val_loss, lr, logged_at FROM ({MERGED_HISTORY_SQL})"


def best_epoch(spark: SparkSession, root: str, best_only: bool = True) -> DataFrame:
    """Per run, the metrics at the first epoch with the lowest usable validation loss (or at the
    last epoch), with the epoch count and the logged minutes."""
    return H.best_epoch(_merged(spark, root), best_only)


def _best_epoch_sql(best_only: bool) -> str:
    order = ("CASE WHEN val_loss IS NULL OR isnan(val_loss) THEN 1 ELSE 0 END, val_loss, epoch" if best_only
             else "epoch DESC")
    return f"""
WITH m AS ({MERGED_HISTORY_SQL}),
r AS (SELECT m.*, row_number() OVER (PARTITION BY run_id ORDER BY {order}) AS pick,
             count(*) OVER (PARTITION BY run_id) AS epochs,
             count(*) FILTER (WHERE val_loss IS NOT NULL AND NOT isnan(val_loss)) OVER (PARTITION BY run_id) AS usable,
             min(logged_at) OVER (PARTITION BY run_id) AS first_at, max(logged_at) OVER (PARTITION BY run_id) AS last_at
      FROM m)
SELECT run_id, epoch, epochs::INT AS epochs,
       round(epoch_us(last_at - first_at) / 60000000.0, 1) AS minutes,
       loss, val_loss, val_grapheme_root_accuracy, val_vowel_diacritic_accuracy, val_consonant_diacritic_accuracy
FROM r WHERE pick = 1 AND usable > 0"""


BEST_EPOCH_SQL = _best_epoch_sql(True)


def search_history_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per search: runs, runs with a usable validation loss, the best run and its loss, and runs
    restarted with changed values."""
    return H.search_history_summary(_history(spark, root))


SEARCH_HISTORY_SUMMARY_SQL = f"""
WITH b AS ({BEST_EPOCH_SQL}),
runs AS (SELECT DISTINCT run_id FROM epoch_history),
restarted AS (SELECT DISTINCT run_id FROM (SELECT DISTINCT * FROM epoch_history) GROUP BY run_id, epoch HAVING count(*) > 1),
per_run AS (SELECT r.run_id, split_part(r.run_id, '/', 1) AS search, b.val_loss,
                   x.run_id IS NOT NULL AS was_restarted
            FROM runs r LEFT JOIN b ON r.run_id = b.run_id LEFT JOIN restarted x ON r.run_id = x.run_id)
SELECT search, count(*)::BIGINT AS runs, count(val_loss)::BIGINT AS runs_with_val,
       arg_min(run_id, (val_loss, run_id)) FILTER (WHERE val_loss IS NOT NULL) AS best_run,
       min(val_loss) AS best_val_loss, count(*) FILTER (WHERE was_restarted)::BIGINT AS restarted_runs
FROM per_run GROUP BY search
"""


# ----------------------------------------------------------------------------- run logs

def run_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per log: configured timeout in seconds, start, end, wall seconds and runtime text."""
    return H.run_durations(TB.table(spark, root, "run_logs"))


RUN_DURATIONS_SQL = """
WITH t AS (
  SELECT path,
         regexp_matches(value, '(?:^|[{,\\s])[''"]timeout[''"]\\s*:') AS has_timeout,
         trim(regexp_extract(value, '(?:^|[{,\\s])[''"]timeout[''"]\\s*:\\s*[''"]?([^''",}]*)', 1)) AS timeout_text,
         nullif(regexp_extract(value, 'script started:\\s*([0-9-]+ [0-9:]+)', 1), '') AS started,
         nullif(regexp_extract(value, 'script ended:\\s*([0-9-]+ [0-9:]+)', 1), '') AS ended
  FROM run_logs),
p AS (
  SELECT path, has_timeout,
         regexp_extract_all(timeout_text, '([0-9]*\\.?[0-9]+)\\s*([dhms]?)', 1) AS nums,
         regexp_extract_all(timeout_text, '([0-9]*\\.?[0-9]+)\\s*([dhms]?)', 2) AS units,
         TRY_CAST(started AS TIMESTAMP) AS start_at, TRY_CAST(ended AS TIMESTAMP) AS end_at
  FROM t),
s AS (
  SELECT path, start_at, end_at,
         CASE WHEN has_timeout AND len(nums) > 0 THEN round(list_sum(list_transform(list_zip(nums, units),
              lambda x: CAST(x[1] AS DOUBLE) * CASE x[2] WHEN 'd' THEN 86400 WHEN 'h' THEN 3600 WHEN 'm' THEN 60
                                                             ELSE 1 END)))::BIGINT END AS timeout_s,
         (epoch(end_at) - epoch(start_at))::BIGINT AS wall_s
  FROM p)
SELECT path, timeout_s, start_at AS "start", end_at AS "end", wall_s,
       CASE WHEN wall_s IS NULL THEN NULL WHEN wall_s = 0 THEN '0s' ELSE concat_ws(' ',
         CASE WHEN wall_s // 86400 > 0 THEN (wall_s // 86400) || 'd' END,
         CASE WHEN wall_s % 86400 // 3600 > 0 THEN (wall_s % 86400 // 3600) || 'h' END,
         CASE WHEN wall_s % 3600 // 60 > 0 THEN (wall_s % 3600 // 60) || 'm' END,
         CASE WHEN wall_s % 60 > 0 THEN (wall_s % 60) || 's' END) END AS runtime
FROM s
"""


def _json_number(field: str, kind: str) -> str:
    value = f"TRY_CAST(trim(json_extract_string(obj, '$.{field}')) AS DOUBLE)"
    return f"TRY_CAST(trunc({value}) AS {kind})" if kind != "DOUBLE" else value


def _dict_number(field: str) -> str:
    return f"TRY_CAST(trim(json_extract_string(dj, '$.{field}')) AS DOUBLE)"


def _head_accuracy(head: str) -> str:
    value = f"coalesce({_dict_number(f'val_{head}_accuracy')}, {_dict_number('val_accuracy')})"
    return f"max(CASE WHEN head = '{head}' THEN {value} END) AS acc_{head}"


def _pick(head: str) -> str:
    json_value = _json_number(f"val_{head}_accuracy", "DOUBLE")
    return f"CASE WHEN j.obj IS NOT NULL THEN {json_value} ELSE h.acc_{head} END AS val_{head}_accuracy"


# Both log dialects: the JSON object of string metrics, else one Python-literal dict per head after
# each 'Completed <head>' line (quotes and literals rewritten to JSON before parsing).
COLLECT_RUN_LOGS_SQL = f"""
WITH base AS (SELECT path, value, regexp_extract(value, '(?s)(\\{{\\s*"[^{{}}]*\\}})', 1) AS json_text FROM run_logs),
j AS (SELECT path, value, CASE WHEN json_text <> '' AND json_valid(json_text) THEN json_text END AS obj FROM base),
sections AS (SELECT path, unnest(string_split(value, 'Completed')) AS section,
                    generate_subscripts(string_split(value, 'Completed'), 1) AS pos FROM j WHERE obj IS NULL),
dicts AS (SELECT path, pos, regexp_extract(section, '^\\s*\\|?\\s*(\\w+)', 1) AS head,
                 regexp_extract(section, '(?m)^\\s*(\\{{''[^{{}}\\n]*\\}})\\s*$', 1) AS d FROM sections),
parsed AS (SELECT path, pos, head,
                  regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(d, '''', '"'),
                    '\\bTrue\\b', 'true', 'g'), '\\bFalse\\b', 'false', 'g'), '\\bNone\\b', 'null', 'g'),
                    '\\bnan\\b', '"NaN"', 'g') AS raw
           FROM dicts WHERE d <> '' AND head <> ''),
valid AS (SELECT path, pos, head, CASE WHEN json_valid(raw) THEN raw END AS dj FROM parsed),
firsts AS (SELECT path, head, arg_min(dj, pos) AS dj FROM valid GROUP BY path, head),
sums AS (SELECT path, sum({_dict_number("time")}) AS time_d, sum({_dict_number("epochs")}) AS epochs_d,
                sum({_dict_number("val_loss")}) AS val_loss_d FROM valid GROUP BY path),
heads AS (SELECT path, {", ".join(_head_accuracy(h) for h in HEADS)} FROM firsts GROUP BY path)
SELECT CASE WHEN j.obj IS NOT NULL THEN {_json_number("time", "BIGINT")} ELSE TRY_CAST(trunc(s.time_d) AS BIGINT) END
         AS time,
       CASE WHEN j.obj IS NOT NULL THEN {_json_number("epochs", "INT")} ELSE TRY_CAST(trunc(s.epochs_d) AS INT) END
         AS epochs,
       CASE WHEN j.obj IS NOT NULL THEN {_json_number("val_loss", "DOUBLE")} ELSE s.val_loss_d END AS val_loss,
       {", ".join(_pick(h) for h in HEADS)},
       j.path AS file
FROM j LEFT JOIN sums s ON j.path = s.path LEFT JOIN heads h ON j.path = h.path
"""


def collect_run_logs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One results row per run log (both dialects), written to ``<out_dir>/results`` and returned
    from the written table."""
    out_dir = out_dir or fresh_dir(spark, "run_results")
    results = parse_run_logs(TB.table(spark, root, "run_logs"))
    results.write.mode("errorifexists").parquet(f"{out_dir}/results")
    return spark.read.parquet(f"{out_dir}/results")


def run_parameters(run_id: str = "run_id") -> F.Column:
    """Map of the ``name=value`` parts of the parameter key (the run id after its second '/')."""
    key = F.regexp_extract(F.col(run_id), r"^[^/]*/[^/]*/(.*)$", 1)
    pairs = H.name_pairs(key)
    return F.map_from_entries(F.transform(pairs, lambda p: F.struct(p["name"], p["value"])))


def write_run_logs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write one sectioned log per run (statistics at the last epoch, parameters from the run key,
    start and end from the logged times) partitioned by search, then collect the written logs."""
    out_dir = out_dir or fresh_dir(spark, "run_logs")
    merged = _merged(spark, root)
    best = H.best_epoch(merged, best_only=False)
    span = merged.groupBy("run_id").agg(F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at"))
    runs = (best.join(span, "run_id")
            .withColumn("time", F.expr("timestampdiff(SECOND, first_at, last_at)"))
            .withColumn("params", run_parameters())
            .withColumn("search", H.search_of()))
    write_logs(format_run_log(runs), f"{out_dir}/logs", by=("search", "run_id"))
    back = read_written_logs(spark, f"{out_dir}/logs")
    parsed = parse_run_logs(back, path_col="run_id")
    return parsed.select("file", "epochs", "val_loss", *[f"val_{h}_accuracy" for h in HEADS])


WRITE_RUN_LOGS_SQL = f"""
SELECT run_id AS file, epochs, val_loss, val_grapheme_root_accuracy, val_vowel_diacritic_accuracy,
       val_consonant_diacritic_accuracy
FROM ({_best_epoch_sql(False)})
"""


# ----------------------------------------------------------------------------- result lines

def _results(spark: SparkSession, root: str) -> DataFrame:
    return typed_results(TB.table(spark, root, "result_lines").dropDuplicates(["file", "line_no"]))


def scan_results(spark: SparkSession, root: str) -> DataFrame:
    """Typed result rows (first seven fields) of every data line of every results file."""
    return _results(spark, root)


_FIELD = "nullif(trim(split_part(line, ',', {i})), '')"
SCAN_RESULTS_SQL = f"""
SELECT file AS source, line_no,
       coalesce(TRY_CAST({_FIELD.format(i=1)} AS BIGINT), TRY_CAST(trunc(TRY_CAST({_FIELD.format(i=1)} AS DOUBLE)) AS BIGINT)) AS time,
       coalesce(TRY_CAST({_FIELD.format(i=2)} AS INT), TRY_CAST(trunc(TRY_CAST({_FIELD.format(i=2)} AS DOUBLE)) AS INT)) AS epochs,
       TRY_CAST({_FIELD.format(i=3)} AS DOUBLE) AS val_loss,
       TRY_CAST({_FIELD.format(i=4)} AS DOUBLE) AS val_grapheme_root_accuracy,
       TRY_CAST({_FIELD.format(i=5)} AS DOUBLE) AS val_vowel_diacritic_accuracy,
       TRY_CAST({_FIELD.format(i=6)} AS DOUBLE) AS val_consonant_diacritic_accuracy,
       {_FIELD.format(i=7)} AS file
FROM (SELECT DISTINCT file, line_no, line FROM result_lines) WHERE line_no > 1
"""


def params_from_names(spark: SparkSession, root: str) -> DataFrame:
    """Long form: one row per (result line, parameter name) found in the row's log file name."""
    return H.params_from_names(_results(spark, root))


# Pairs of a file name found by splitting it on '-': a part holding '=' after a non-empty name starts
# a pair, other parts continue the previous value (so '1e-09' stays whole).
_PAIRS_SQL = f"""
WITH rows_ AS (SELECT source, line_no, file FROM ({SCAN_RESULTS_SQL}) WHERE file IS NOT NULL),
stems AS (SELECT source, line_no, string_split(regexp_replace(regexp_replace(regexp_extract(file, '([^/]*)$', 1),
                 '-submission\\.log$', ''), '\\.log$', ''), '-') AS parts FROM rows_),
tokens AS (SELECT source, line_no, unnest(parts) AS token, generate_subscripts(parts, 1) AS pos FROM stems),
grouped AS (SELECT *, sum(CASE WHEN regexp_matches(token, '^[^=]+=') THEN 1 ELSE 0 END)
                      OVER (PARTITION BY source, line_no ORDER BY pos) AS grp FROM tokens),
pairs AS (SELECT source, line_no, grp, string_agg(token, '-' ORDER BY pos) AS pair FROM grouped WHERE grp > 0
          GROUP BY source, line_no, grp),
named AS (SELECT source, line_no, grp, split_part(pair, '=', 1) AS name, substr(pair, strpos(pair, '=') + 1) AS value
          FROM pairs)
SELECT source, line_no, name, arg_min(value, grp) AS value, min(grp) AS grp FROM named GROUP BY source, line_no, name
"""

PARAMS_FROM_NAMES_SQL = f"SELECT source, line_no, name, value FROM ({_PAIRS_SQL})"

AUTOCAST_SQL = f"""
SELECT name,
       CASE WHEN (bool_and(regexp_matches(value, '^-?[0-9]+$')) FILTER (WHERE value <> '')) IS NOT FALSE THEN 'bigint'
            WHEN (bool_and(regexp_matches(value, '^-?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][-+]?[0-9]+)?$'))
                  FILTER (WHERE value <> '')) IS NOT FALSE THEN 'double'
            ELSE 'string' END AS type,
       count(*) FILTER (WHERE value <> '')::BIGINT AS "values"
FROM ({PARAMS_FROM_NAMES_SQL}) GROUP BY name
"""


def _wide_params(spark: SparkSession, root: str) -> DataFrame:
    return H.wide_params(H.params_from_names(_results(spark, root)))


def autocast(spark: SparkSession, root: str) -> DataFrame:
    """Per parameter name: the type chosen from all its non-empty values, and how many there were.

    Type choice is a partial aggregate over the long form; the cells a row lacks are '' in the wide
    view and take no part in the decision, so they are never materialised.  ``autocast_table``
    applies the types to the wide view."""
    return H.autocast_types(H.params_from_names(_results(spark, root)))


def autocast_table(spark: SparkSession, root: str) -> DataFrame:
    """The wide parameter view with every column cast to its inferred type."""
    long = H.params_from_names(_results(spark, root))
    types = {r["name"]: r["type"] for r in H.autocast_types(long).collect()}
    return H.autocast(H.wide_params(long), types)


def derived_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Minutes (half-even) and mean of the non-null validation accuracies per result row."""
    return H.derived_metrics(_results(spark, root)).select("source", "line_no", "time_min", "val_accuracy")


DERIVED_METRICS_SQL = f"""
SELECT source, line_no, round_even(time / 60.0, 0)::BIGINT AS time_min,
       list_avg(list_filter([val_grapheme_root_accuracy, val_vowel_diacritic_accuracy, val_consonant_diacritic_accuracy],
                            lambda x: x IS NOT NULL)) AS val_accuracy
FROM ({SCAN_RESULTS_SQL})
"""


def leaderboard(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` lowest numeric validation losses of each results file."""
    out = H.leaderboard(_results(spark, root), k, "source")
    return out.select("source", "rank", "line_no", "val_loss", "time", "epochs", "file")


LEADERBOARD_SQL = f"""
SELECT * FROM (
  SELECT source, row_number() OVER (PARTITION BY source ORDER BY val_loss, line_no)::INT AS rank,
         line_no, val_loss, time, epochs, file
  FROM ({SCAN_RESULTS_SQL}) WHERE val_loss IS NOT NULL)
WHERE rank <= 10
"""


SEARCH_RESULTS_REPORT_SQL = f"""
WITH r AS ({SCAN_RESULTS_SQL}),
p AS (SELECT source, line_no, map_from_entries(list(struct_pack(k := name, v := value) ORDER BY grp)) AS params
      FROM ({_PAIRS_SQL}) GROUP BY source, line_no)
SELECT r.source, r.line_no,
       row_number() OVER (ORDER BY r.val_loss NULLS LAST, r.file NULLS LAST, r.source, r.line_no)::INT AS rank,
       r.time, round_even(r.time / 60.0, 0)::BIGINT AS time_min, r.epochs, r.val_loss,
       list_avg(list_filter([r.val_grapheme_root_accuracy, r.val_vowel_diacritic_accuracy,
                             r.val_consonant_diacritic_accuracy], lambda x: x IS NOT NULL)) AS val_accuracy,
       r.file,
       CASE WHEN r.file IS NULL THEN NULL ELSE coalesce(p.params, MAP {{}}::MAP(VARCHAR, VARCHAR)) END AS params
FROM r LEFT JOIN p ON r.source = p.source AND r.line_no = p.line_no
"""


def search_results_report(spark: SparkSession, root: str) -> DataFrame:
    """Every result row typed, with its parameters as a map, derived metrics, and a rank over all
    rows by numeric validation loss (nulls last, ties by file and line)."""
    rows = H.derived_metrics(_results(spark, root)).withColumn("params", H.params_map("file"))
    order = [F.col("val_loss").asc_nulls_last(), F.col("file").asc_nulls_last(), F.col("source"), F.col("line_no")]
    ranked = rank_within(rows, [], order, "_pos").withColumn("rank", (F.col("_pos") + 1).cast("int"))
    return ranked.select("source", "line_no", "rank", "time", "time_min", "epochs", "val_loss", "val_accuracy",
                         "file", "params")


# ----------------------------------------------------------------------------- parameter grids

def _options(spark: SparkSession, root: str) -> DataFrame:
    return TB.table(spark, root, "search_options").dropDuplicates(["search", "name"])


# Trials of each search: every parameter's options (a list's distinct items, an object's keys, or
# the one scalar), their product built one parameter at a time, then the chosen presets' entries
# for names the search does not set itself.
EXPAND_GRID_SQL = """
WITH RECURSIVE o AS (SELECT DISTINCT search, name, trim(value) AS v FROM search_options),
opts AS (
  SELECT search, name, v, json_type(v::JSON) AS kind,
         CASE json_type(v::JSON)
           WHEN 'ARRAY' THEN list_distinct(list_transform(json_extract(v::JSON, '$[*]'), lambda x: x->>'$'))
           WHEN 'OBJECT' THEN json_keys(v::JSON)
           WHEN 'VARCHAR' THEN [v::JSON->>'$']
           ELSE [v] END AS options,
         row_number() OVER (PARTITION BY search ORDER BY name) AS k
  FROM o),
sizes AS (SELECT search, max(k) AS n, list(name) AS names FROM opts GROUP BY search),
prod(search, k, trial) AS (
  SELECT search, 0, []::STRUCT(name VARCHAR, value VARCHAR)[] FROM sizes
  UNION ALL
  SELECT p.search, p.k + 1, list_append(p.trial, {'name': o.name, 'value': u.opt})
  FROM prod p JOIN opts o ON o.search = p.search AND o.k = p.k + 1, unnest(o.options) AS u(opt)),
trials AS (SELECT p.search, row_number() OVER () AS tid, p.trial, s.names
           FROM prod p JOIN sizes s ON p.search = s.search AND p.k = s.n),
chosen AS (SELECT search, tid, names, u.e.name AS name, u.e.value AS value FROM trials, unnest(trial) AS u(e)),
preset_keys AS (
  SELECT c.search, c.tid, c.names, o.name AS via, json_extract(o.v::JSON, '$."' || c.value || '"') AS preset
  FROM chosen c JOIN opts o ON o.search = c.search AND o.name = c.name AND o.kind = 'OBJECT'),
preset_rows AS (
  SELECT search, tid, via, u.key AS name, preset->>('$."' || u.key || '"') AS value
  FROM preset_keys, unnest(json_keys(preset)) AS u(key)
  WHERE NOT list_contains(names, u.key)),
entries AS (
  SELECT search, tid, name, value FROM chosen
  UNION ALL
  SELECT search, tid, name, arg_min(value, via) FROM preset_rows GROUP BY search, tid, name)
SELECT DISTINCT search, map_from_entries(list({'k': name, 'v': value} ORDER BY name)) AS params
FROM entries GROUP BY search, tid
"""

RUN_KEYS_SQL = f"""
WITH RECURSIVE o AS (SELECT DISTINCT search, name, trim(value) AS v FROM search_options),
multi AS (
  SELECT search, name FROM o
  WHERE CASE json_type(v::JSON)
          WHEN 'ARRAY' THEN len(list_distinct(list_transform(json_extract(v::JSON, '$[*]'), lambda x: x->>'$')))
          WHEN 'OBJECT' THEN len(json_keys(v::JSON))
          ELSE 1 END >= 2),
grid AS ({EXPAND_GRID_SQL}),
pairs AS (SELECT g.search, g.params, u.e.key AS name, replace(u.e.key || '=' || u.e.value, ' ', '') AS pair
          FROM grid g, unnest(map_entries(g.params)) AS u(e)),
keyed AS (
  SELECT p.search, p.params,
         string_agg(p.pair, '-' ORDER BY p.name) AS "key",
         coalesce(string_agg(p.pair, '_' ORDER BY p.name) FILTER (WHERE m.name IS NOT NULL), '') AS run_name
  FROM pairs p LEFT JOIN multi m ON p.search = m.search AND p.name = m.name
  GROUP BY p.search, p.params),
groups AS (SELECT search, string_agg(name, '-' ORDER BY name) FILTER (WHERE NOT starts_with(name, '~')) AS grp
           FROM multi GROUP BY search)
SELECT DISTINCT k.search, k."key", k.run_name AS name,
       'logs/' || k.search || '/' || coalesce(g.grp, '') || '/' || k.run_name AS dir
FROM keyed k LEFT JOIN groups g ON k.search = g.search
"""

PENDING_TRIALS_SQL = f"""
WITH k AS ({RUN_KEYS_SQL}),
done AS (SELECT DISTINCT regexp_extract(path, '([^/]*)$', 1) AS file FROM run_logs)
SELECT search, "key" FROM k WHERE "key" || '-submission.log' NOT IN (SELECT file FROM done)
"""


def expand_grid(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trials of each search's parameter options, presets merged in."""
    return H.expand_grid(_options(spark, root))


def run_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key, run name and log directory of every trial."""
    options = _options(spark, root)
    return H.run_keys(H.expand_grid(options), options).dropDuplicates(["search", "key"])


def pending_trials(spark: SparkSession, root: str, force: bool = False) -> DataFrame:
    """Trials whose '<key>-submission.log' is not among the stored run logs (all when ``force``)."""
    return H.pending_trials(run_keys(spark, root), TB.table(spark, root, "run_logs"), force)


# ----------------------------------------------------------------------------- lessons from stored runs

def patience_replay(spark: SparkSession, root: str) -> DataFrame:
    """Epochs that early stopping with each patience would have saved, and the loss it would have cost."""
    return H.patience_replay(_merged(spark, root))


def parameter_effects(spark: SparkSession, root: str) -> DataFrame:
    """The values of every search parameter compared by the validation loss of all stored runs."""
    files = _results(spark, root).select("file", "val_loss", "epochs") \
        .unionByName(parse_run_logs(TB.table(spark, root, "run_logs")).select("file", "val_loss", "epochs"))
    search = F.regexp_extract("file", "submissions/(.*?)__", 1)
    logged = files.select(search.alias("search"), H.file_stem(F.col("file")).alias("stem"), "val_loss", "epochs")
    trained = best_epoch(spark, root).select(
        H.search_of().alias("search"), F.regexp_extract("run_id", "^[^/]*/[^/]*/(.*)$", 1).alias("stem"), "val_loss", "epochs")
    return H.parameter_effects(logged.unionByName(trained))
