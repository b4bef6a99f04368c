"""Experiment tables: parameter grids and run keys, merged epoch histories, best epochs, run
durations, and typed result rows with parameters recovered from file names.

Per-run selections use ``max_by`` / ``min_by`` aggregates instead of windows: they are partial
aggregates, so a run (or search) with very many rows is combined inside each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glyphkit import HEADS
from glyphkit.operators.joins import broadcast_if_small

VAL_ACCURACIES = tuple(f"val_{h}_accuracy" for h in HEADS)

# A name=value pair inside a dash-joined file name: a name is a run of characters other than '-'
# and '='; its value runs up to the next '-name=' or the end, so '1e-09' stays whole.
PAIR_PATTERN = r"(?:^|-)([^-=]+)=(.*?)(?=-[^-=]+=|$)"


# ----------------------------------------------------------------------------- histories

def merge_history(history: DataFrame, key=("run_id", "epoch"), version: str = "logged_at") -> DataFrame:
    """One row per (run, epoch): the row with the latest ``version`` wins (exact repeats are equal,
    so any of them may win)."""
    others = [c for c in history.columns if c not in key]
    merged = history.groupBy(*key).agg(F.max_by(F.struct(*others), F.col(version)).alias("_r"))
    return merged.select(*key, *[F.col(f"_r.{c}").alias(c) for c in others])


def usable(col: str) -> F.Column:
    return F.col(col).isNotNull() & ~F.isnan(F.col(col))


def best_epoch(merged: DataFrame, best_only: bool = True, metric: str = "val_loss") -> DataFrame:
    """Per run the metrics at the first epoch with the lowest usable ``metric`` (``best_only``) or at
    the last epoch; runs without any usable value give no row.  ``epochs`` counts epochs and
    ``minutes`` is the logged span rounded to 1 decimal."""
    metrics = ["loss", metric, *VAL_ACCURACIES]
    row = F.struct(*[F.col(c) for c in ["epoch", *metrics]])
    order = F.when(usable(metric), F.struct(F.col(metric), F.col("epoch")))
    pick = F.min_by(row, order) if best_only else F.max_by(row, F.col("epoch"))
    g = merged.groupBy("run_id").agg(
        pick.alias("_r"), F.count(F.lit(1)).alias("epochs"), F.count_if(usable(metric)).alias("_usable"),
        F.min("logged_at").alias("_first"), F.max("logged_at").alias("_last"))
    minutes = F.round(F.expr("timestampdiff(MICROSECOND, _first, _last)") / F.lit(60_000_000.0), 1)
    return g.where(F.col("_usable") > 0).select(
        "run_id", F.col("_r.epoch").cast("int").alias("epoch"), F.col("epochs").cast("int"), minutes.alias("minutes"),
        *[F.col(f"_r.{c}").alias(c) for c in metrics])


def restarted_runs(history: DataFrame, key=("run_id", "epoch")) -> DataFrame:
    """Runs that logged some epoch more than once with different values."""
    distinct = history.distinct()
    per_epoch = distinct.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    return per_epoch.where(F.col("_n") > 1).select("run_id").distinct()


def search_of(run_id: str = "run_id") -> F.Column:
    return F.substring_index(F.col(run_id), "/", 1)


def search_history_summary(history: DataFrame) -> DataFrame:
    """Per search: runs, runs with a usable validation loss, the best run by best-epoch validation
    loss (ties by run id) and runs that were restarted with changed values."""
    merged = merge_history(history.distinct())
    best = best_epoch(merged, True).select("run_id", "val_loss")
    runs = merged.select("run_id").distinct()
    restarted = restarted_runs(history).withColumn("_restarted", F.lit(1))
    per_run = runs.join(best, "run_id", "left").join(restarted, "run_id", "left").withColumn("search", search_of())
    best_key = F.when(F.col("val_loss").isNotNull(), F.struct("val_loss", "run_id"))
    return per_run.groupBy("search").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.count("val_loss").cast("bigint").alias("runs_with_val"),
        F.min_by(F.col("run_id"), best_key).alias("best_run"),
        F.min("val_loss").alias("best_val_loss"),
        F.count("_restarted").cast("bigint").alias("restarted_runs"))


# ----------------------------------------------------------------------------- durations

def duration_seconds(text: F.Column) -> F.Column:
    """Seconds in a duration text: numbers with units d, h, m, s summed ('1h 30m' is 5,400); a bare
    number is seconds.  Null when the text holds no number."""
    pattern = r"([0-9]*\.?[0-9]+)\s*([dhms]?)"
    nums = F.regexp_extract_all(text, F.lit(pattern), 1)
    units = F.regexp_extract_all(text, F.lit(pattern), 2)
    scale = F.create_map(F.lit("d"), F.lit(86400.0), F.lit("h"), F.lit(3600.0), F.lit("m"), F.lit(60.0),
                         F.lit("s"), F.lit(1.0), F.lit(""), F.lit(1.0))
    parts = F.zip_with(nums, units, lambda n, u: n.cast("double") * F.element_at(scale, u))
    total = F.aggregate(parts, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(nums) > 0, F.round(total).cast("bigint"))


def format_duration(seconds: F.Column) -> F.Column:
    """'Xd Xh Xm Xs' leaving out zero parts; '0s' for 0; null for null."""
    d = F.floor(seconds / 86400)
    h = F.floor(F.pmod(seconds, 86400) / 3600)
    m = F.floor(F.pmod(seconds, 3600) / 60)
    s = F.pmod(seconds, 60)
    parts = F.concat_ws(" ", F.when(d > 0, F.concat(d.cast("string"), F.lit("d"))),
                        F.when(h > 0, F.concat(h.cast("string"), F.lit("h"))),
                        F.when(m > 0, F.concat(m.cast("string"), F.lit("m"))),
                        F.when(s > 0, F.concat(s.cast("string"), F.lit("s"))))
    return F.when(seconds.isNull(), F.lit(None)).when(seconds == 0, F.lit("0s")).otherwise(parts)


def param_text(value: F.Column, name: str) -> F.Column:
    """The text of parameter ``name`` in a log's parameter lines (``'name': 'value'`` or JSON),
    matching the whole name, so 'timeout' is not found inside '~timeout'."""
    pattern = r"""(?:^|[{,\s])['"]""" + name + r"""['"]\s*:\s*['"]?([^'",}]*)"""
    got = F.regexp_extract(value, pattern, 1)
    return F.when(value.rlike(pattern), F.trim(got))


def run_durations(logs: DataFrame) -> DataFrame:
    """Per log: the configured timeout in seconds, start and end, wall seconds and runtime text."""
    value = F.col("value")
    started = F.regexp_extract(value, r"script started:\s*([0-9-]+ [0-9:]+)", 1)
    ended = F.regexp_extract(value, r"script ended:\s*([0-9-]+ [0-9:]+)", 1)
    out = logs.select(
        "path", duration_seconds(param_text(value, "timeout")).alias("timeout_s"),
        F.when(started != "", F.try_to_timestamp(started, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")).alias("start"),
        F.when(ended != "", F.try_to_timestamp(ended, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")).alias("end"))
    out = out.withColumn("wall_s", F.expr("timestampdiff(SECOND, start, `end`)").cast("bigint"))
    return out.withColumn("runtime", format_duration(F.col("wall_s")))


# ----------------------------------------------------------------------------- result rows

def file_stem(path: F.Column) -> F.Column:
    """File name after the last '/', without '-submission.log' (or '.log')."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.regexp_replace(F.regexp_replace(name, r"-submission\.log$", ""), r"\.log$", "")


def name_pairs(stem: F.Column) -> F.Column:
    """Array of (name, value) structs for every name=value pair of a dash-joined name."""
    names = F.regexp_extract_all(stem, F.lit(PAIR_PATTERN), 1)
    values = F.regexp_extract_all(stem, F.lit(PAIR_PATTERN), 2)
    return F.arrays_zip(names.alias("name"), values.alias("value"))


def params_from_names(rows: DataFrame, file_col: str = "file", keys=("source", "line_no")) -> DataFrame:
    """Long form: one row per (row, parameter name) found in the row's file name; a name written
    twice keeps its first value.  Each row's pairs are exploded where the row is, and the first-value
    rule is a per-row array step, so nothing is shuffled."""
    return rows.select(*keys, F.explode(F.map_entries(params_map(file_col))).alias("_p")).select(
        *keys, F.col("_p.key").alias("name"), F.col("_p.value").alias("value"))


def params_map(file_col: str = "file") -> F.Column:
    """Map of name to value text for the pairs of a file name (a repeated name keeps its first value)."""
    pairs = name_pairs(file_stem(F.col(file_col)))
    first = F.aggregate(pairs, F.array().cast("array<struct<name:string,value:string>>"),
                        lambda acc, p: F.when(F.exists(acc, lambda q: q["name"] == p["name"]), acc)
                        .otherwise(F.concat(acc, F.array(p))))
    return F.map_from_entries(first)


def wide_params(long: DataFrame, keys=("source", "line_no"), names: list[str] | None = None) -> DataFrame:
    """One text column per parameter name, '' where a row lacks it.  The distinct names are read
    first (a small action) unless given."""
    if names is None:
        names = [r[0] for r in long.select("name").distinct().orderBy("name").collect()]
    wide = long.groupBy(*keys).pivot("name", names).agg(F.first("value"))
    return wide.select(*keys, *[F.coalesce(F.col(f"`{n}`"), F.lit("")).alias(n) for n in names])


INTEGER_TEXT = r"^-?[0-9]+$"
NUMBER_TEXT = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$"


def autocast_types(long: DataFrame) -> DataFrame:
    """Per name: 'bigint' if every non-empty value is an integer, else 'double' if every one is a
    decimal or exponent number, else 'string'; and how many values were non-empty."""
    ne = F.col("value") != ""
    g = long.groupBy("name").agg(
        F.count_if(ne).cast("bigint").alias("values"),
        F.coalesce(F.bool_and(F.when(ne, F.col("value").rlike(INTEGER_TEXT))), F.lit(True)).alias("_int"),
        F.coalesce(F.bool_and(F.when(ne, F.col("value").rlike(NUMBER_TEXT))), F.lit(True)).alias("_num"))
    return g.select("name", F.when(F.col("_int"), "bigint").when(F.col("_num"), "double").otherwise("string").alias("type"),
                    "values")


def autocast(wide: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the text columns named in ``types``; '' becomes null for numeric types."""
    cols = []
    for c in wide.columns:
        t = types.get(c)
        if t in ("bigint", "double"):
            cols.append(F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c)).try_cast(t).alias(c))
        else:
            cols.append(F.col(c))
    return wide.select(*cols)


def derived_metrics(results: DataFrame) -> DataFrame:
    """``time_min``: seconds / 60 rounded half to even; ``val_accuracy``: mean of the non-null
    validation accuracies (null when all are null)."""
    accs = F.filter(F.array(*[F.col(c) for c in VAL_ACCURACIES]), lambda x: x.isNotNull())
    mean = F.when(F.size(accs) > 0, F.aggregate(accs, F.lit(0.0), lambda a, x: a + x) / F.size(accs))
    return results.withColumn("time_min", F.bround(F.col("time") / 60.0, 0).cast("bigint")) \
        .withColumn("val_accuracy", mean)


def leaderboard(results: DataFrame, k: int | None = 10, by: str | None = "source", order: str = "val_loss",
                descending: bool = False, fields: list[str] | None = None) -> DataFrame:
    """Top ``k`` rows by the numeric value of ``order`` (default the validation loss; any metric or
    parameter column) per ``by`` group, ties by line number, projected to ``fields`` when given;
    rows without a value are left out.  A row-number filter lets Spark keep only k rows per group in
    each task before the shuffle, so a large group never reaches one task whole."""
    ranked = results.where(F.col(order).isNotNull())
    key = F.col(order).desc() if descending else F.col(order).asc()
    w = Window.partitionBy(by).orderBy(key, F.col("line_no")) if by else Window.orderBy(key, F.col("line_no"))
    ranked = ranked.withColumn("rank", F.row_number().over(w).cast("int"))
    ranked = ranked.where(F.col("rank") <= k) if k else ranked
    if fields:
        keep = ([by] if by else []) + ["rank"] + [f for f in fields if f not in (by, "rank")]
        ranked = ranked.select(*keep)
    return ranked


# ----------------------------------------------------------------------------- parameter grids

#: A number in JSON outside of strings: what follows it up to the end holds whole strings only.
JSON_NUMBER = r'(?<=[\[,:\s])(-?[0-9][0-9.eE+-]*)(?=(?:[^"]|"(?:[^"\\]|\\.)*+")*+$)'


def option_lists(options: DataFrame) -> DataFrame:
    """Per (search, name): the distinct option texts and, for preset objects, each option's preset
    as a map of name to value text, numbers as written."""
    v = F.trim(F.col("value"))
    is_list = v.startswith("[")
    is_obj = v.startswith("{")
    # Numbers become strings first, as parsing would rewrite 0.0001 to 1.0E-4.
    quoted = F.regexp_replace(v, JSON_NUMBER, '"$1"')
    as_list = F.from_json(quoted, T.ArrayType(T.StringType()))
    as_obj = F.from_json(quoted, T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType())))
    scalar = F.when(v.startswith('"'), F.from_json(F.concat(F.lit("["), v, F.lit("]")), T.ArrayType(T.StringType()))[0]).otherwise(v)
    opts = (F.when(is_list, F.array_distinct(as_list))
            .when(is_obj, F.array_sort(F.map_keys(as_obj)))
            .otherwise(F.array(scalar)))
    presets = F.when(is_obj, as_obj)
    return options.select("search", "grp", "name", opts.alias("options"), presets.alias("presets"))


#: Trials whose numbers are listed in one row while a grid is expanded.
TRIAL_BLOCK = 10_000


def expand_grid(options: DataFrame) -> DataFrame:
    """Distinct trials per search: the Cartesian product of every parameter's options, with each
    chosen preset merged in and options set explicitly in the search winning over preset keys.

    A search's option lists are configuration (a handful of rows) and gathered per search.  Its trials are
    numbered; each number is a row of its own, from which the trial's options follow.
    """
    lists = option_lists(options)
    per_search = lists.groupBy("search").agg(
        F.collect_list(F.struct("name", "options", "presets")).alias("params"))
    empty = F.create_map().cast(T.MapType(T.StringType(), T.StringType()))

    def combinations(params):
        return F.aggregate(params, F.lit(1).cast("long"), lambda n, p: n * F.size(p["options"]))

    def chosen_options(number):
        return F.map_from_entries(F.transform(F.col("params"), lambda p, i: F.struct(p["name"], F.get(p["options"], F.pmod(
            F.floor(number / combinations(F.slice(F.col("params"), 1, i))), F.size(p["options"])).cast("int")))))

    numbered = per_search.withColumn("_n", combinations(F.col("params"))).where(F.col("_n") > 0) \
        .withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / TRIAL_BLOCK)))) \
        .withColumn("_number", F.explode(F.sequence(F.col("_block") * TRIAL_BLOCK, F.least(
            F.col("_n"), (F.col("_block") + 1) * TRIAL_BLOCK) - 1)))
    explicit = F.transform(F.col("params"), lambda p: p["name"])
    trials = numbered.select("search", "params", explicit.alias("_explicit"), chosen_options(F.col("_number")).alias("_t"))

    def preset_for(p):
        chosen = F.element_at(F.coalesce(p["presets"], F.create_map().cast(
            T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType())))), F.element_at(F.col("_t"), p["name"]))
        return F.coalesce(chosen, empty)

    merged_presets = F.aggregate(F.col("params"), empty, lambda acc, p: F.map_concat(
        acc, F.map_filter(preset_for(p), lambda k, _: ~F.array_contains(F.col("_explicit"), k) & ~F.map_contains_key(acc, k))))
    full = trials.select("search", F.map_concat(F.col("_t"), merged_presets).alias("_m"))
    entries = F.array_sort(F.map_entries(F.col("_m")))
    return full.select("search", entries.alias("_e")).distinct().select("search", F.map_from_entries("_e").alias("params"))


def option_counts(options: DataFrame) -> DataFrame:
    return option_lists(options).select("search", "name", F.size("options").alias("n_options"))


def _pair_text(entry: F.Column) -> F.Column:
    return F.regexp_replace(F.concat(entry["key"], F.lit("="), entry["value"]), " ", "")


def trial_key(params: F.Column) -> F.Column:
    """Sorted name=value pairs of a trial's parameters joined by '-', spaces removed."""
    return F.array_join(F.transform(F.array_sort(F.map_entries(params)), _pair_text), "-")


def run_keys(trials: DataFrame, options: DataFrame) -> DataFrame:
    """Per trial: ``key`` (sorted name=value pairs joined by '-', spaces removed), ``name`` (pairs of
    parameters with 2 or more options, joined by '_'), and ``dir`` = logs/<search>/<group>/<name>,
    where ``group`` joins those parameter names by '-', leaving out names starting with '~'."""
    multi = (option_counts(options).where(F.col("n_options") >= 2).groupBy("search")
             .agg(F.array_sort(F.collect_list("name")).alias("_multi")))
    with_multi = trials.join(broadcast_if_small(multi, 100_000), "search", "left").withColumn(
        "_multi", F.coalesce("_multi", F.array().cast("array<string>")))
    entries = F.array_sort(F.map_entries(F.col("params")))
    name = F.array_join(F.transform(F.filter(entries, lambda e: F.array_contains(F.col("_multi"), e["key"])), _pair_text), "_")
    group = F.array_join(F.filter(F.col("_multi"), lambda n: ~n.startswith("~")), "-")
    return with_multi.select("search", trial_key(F.col("params")).alias("key"), name.alias("name"),
                             F.concat_ws("/", F.lit("logs"), F.col("search"), group, name).alias("dir"))


def pending_trials(keys: DataFrame, logs: DataFrame, force: bool = False) -> DataFrame:
    """Trials with no log named '<key>-submission.log' yet (all trials when ``force``)."""
    if force:
        return keys.select("search", "key")
    done = logs.select(F.regexp_extract(F.col("path"), r"([^/]*)$", 1).alias("_file")).distinct()
    wanted = keys.withColumn("_file", F.concat(F.col("key"), F.lit("-submission.log")))
    return wanted.join(done, "_file", "left_anti").select("search", "key")


def patience_replay(merged: DataFrame, patiences=(0, 1, 2, 3, 4, 5, 6, 8, 16, 32)) -> DataFrame:
    """What early stopping would have done to each run: one row per run and patience.

    Training stops at the first epoch that ends a row of ``patience`` epochs without a new lowest
    ``val_loss`` (0 acts like 1).  NaN is never a new lowest.  Epochs without ``val_loss`` do not count, and
    runs that never have a number as ``val_loss`` give no rows.
    """
    run = Window.partitionBy("run_id").orderBy("epoch")
    so_far, earlier = run.rowsBetween(Window.unboundedPreceding, 0), run.rowsBetween(Window.unboundedPreceding, -1)
    number = F.when(~F.isnan("val_loss"), F.col("val_loss"))
    rows = merged.where(F.col("val_loss").isNotNull()).select("run_id", "epoch", number.alias("loss")) \
        .withColumn("place", F.row_number().over(run)).withColumn("best", F.min("loss").over(so_far)) \
        .withColumn("before", F.min("loss").over(earlier)) \
        .withColumn("better", F.coalesce(F.col("loss") < F.coalesce("before", F.lit(float("inf"))), F.lit(False)))
    since = F.col("place") - F.coalesce(F.max(F.when(F.col("better"), F.col("place"))).over(so_far), F.lit(0))
    tried = rows.withColumn("since", since).withColumn("patience", F.explode(F.array(*map(F.lit, patiences))))
    state = F.struct("epoch", "place", "best")
    stops = (~F.col("better")) & (F.col("since") >= F.greatest("patience", F.lit(1)))
    runs = tried.groupBy("run_id", "patience").agg(
        F.min(F.when(stops, state)).alias("stop"), F.max(state).alias("last"), F.min("loss").alias("lowest")).where(F.col("lowest").isNotNull())
    end = F.coalesce("stop", "last")
    return runs.select("run_id", "patience", F.col("stop").isNotNull().alias("stopped"), end["epoch"].cast("int").alias("stop_epoch"),
                       end["best"].alias("best_loss"), (end["best"] - F.col("lowest")).alias("loss_cost"),
                       (F.col("last.place") - end["place"]).cast("int").alias("epochs_saved"))


def parameter_effects(runs: DataFrame) -> DataFrame:
    """Per search and parameter, its values ranked by the median ``val_loss`` of the runs that have them.

    ``runs`` has ``search``, ``stem`` (the dash-joined name=value pairs), ``val_loss`` and ``epochs``.  Runs
    without a number as ``val_loss`` are left out.
    """
    good = runs.where(F.col("val_loss").isNotNull() & ~F.isnan("val_loss")).withColumn("file", F.concat("stem", F.lit(".log")))
    pairs = good.select("search", "val_loss", "epochs", F.explode(F.map_entries(params_map("file"))).alias("p")) \
        .select("search", F.regexp_replace("p.key", "^~", "").alias("name"), F.col("p.value").alias("value"), "val_loss", "epochs")
    values = pairs.groupBy("search", "name", "value").agg(
        F.count("val_loss").alias("runs"), F.min("val_loss").alias("best_loss"), F.median("val_loss").alias("median_loss"),
        F.avg("epochs").alias("mean_epochs"))
    return values.withColumn("rank", F.row_number().over(Window.partitionBy("search", "name").orderBy("median_loss", "value")))
