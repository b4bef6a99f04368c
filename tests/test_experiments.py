"""Experiment tables: durations, run keys and grids, parameters from file names, type inference,
run logs in both dialects, and written logs read back."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from glyphkit.operators import experiments as H
from glyphkit.plans import experiments


def test_duration_texts_become_seconds(spark):
    texts = ["24h", "110m", "1h 30m", "1.5d", "36000", "2d", None, "none"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(H.duration_seconds(F.col("t"))).collect()]
    assert got == [86400, 6600, 5400, 129600, 36000, 172800, None, None]


def test_seconds_format_as_runtime_text(spark):
    df = spark.createDataFrame([(8058,), (0,), (90061,), (None,)], "s bigint")
    got = [r[0] for r in df.select(H.format_duration(F.col("s"))).collect()]
    assert got == ["2h 14m 18s", "0s", "1d 1h 1m 1s", None]


def test_run_durations_of_the_stored_logs(spark, small):
    rows = experiments.run_durations(spark, small).collect()
    assert rows and all(r["wall_s"] is None or r["wall_s"] >= 0 for r in rows)
    for r in rows:
        if r["start"] is not None and r["end"] is not None:
            assert r["wall_s"] == int((r["end"] - r["start"]).total_seconds())


def options(spark, rows):
    return spark.createDataFrame(rows, "search string, grp string, name string, value string")


def test_run_key_example(spark):
    opts = options(spark, [("s", "train", "patience", "2"), ("s", "train", "min_lr", '"1e-05"')])
    rows = H.run_keys(H.expand_grid(opts), opts).collect()
    assert [(r["key"], r["name"], r["dir"]) for r in rows] == [("min_lr=1e-05-patience=2", "", "logs/s//")]


def test_grid_expands_lists_and_merges_presets_with_explicit_values_winning(spark):
    presets = {"fast": {"optimizer": "Adam", "learning_rate": 0.01}, "slow": {"optimizer": "SGD", "momentum": 0.9}}
    opts = options(spark, [
        ("g", "train", "scheme", json.dumps(presets)),
        ("g", "train", "learning_rate", "[0.1, 1.0, 0.1]"),
        ("g", "train", "~timeout", '"24h"'),
    ])
    trials = {tuple(sorted(r["params"].items())) for r in H.expand_grid(opts).collect()}
    assert len(trials) == 4
    for t in trials:
        d = dict(t)
        assert d["learning_rate"] in ("0.1", "1.0") and d["~timeout"] == "24h"
        assert d["optimizer"] == {"fast": "Adam", "slow": "SGD"}[d["scheme"]]
        assert ("momentum" in d) == (d["scheme"] == "slow")
    keys = {r["name"]: r["dir"] for r in H.run_keys(H.expand_grid(opts), opts).collect()}
    assert all(d.startswith("logs/g/learning_rate-scheme/") for d in keys.values())


def test_parameters_from_file_names_match_whole_names(spark):
    name = "./out/optimized_scheduler=Adam_plateau-scheduler=plateau-min_lr=1e-09-patience=16-submission.log"
    df = spark.createDataFrame([("f", 2, name)], "source string, line_no int, file string")
    got = {r["name"]: r["value"] for r in H.params_from_names(df).collect()}
    assert got == {"optimized_scheduler": "Adam_plateau", "scheduler": "plateau", "min_lr": "1e-09", "patience": "16"}


def test_autocast_decides_from_every_non_empty_value(spark):
    long = spark.createDataFrame([("a", "1"), ("a", "-2"), ("a", ""), ("b", "1"), ("b", "-1.5"), ("b", "1.5e-3"),
                                  ("c", "1"), ("c", "x"), ("d", "")], "name string, value string")
    got = {r["name"]: (r["type"], r["values"]) for r in H.autocast_types(long).collect()}
    assert got == {"a": ("bigint", 2), "b": ("double", 3), "c": ("string", 2), "d": ("bigint", 0)}


def test_derived_metrics_round_half_to_even(spark):
    df = spark.createDataFrame([(150, 0.5, None, 1.0), (210, None, None, None)],
                               "time bigint, val_grapheme_root_accuracy double, val_vowel_diacritic_accuracy double, "
                               "val_consonant_diacritic_accuracy double")
    got = [(r["time_min"], r["val_accuracy"]) for r in H.derived_metrics(df).collect()]
    assert got == [(2, 0.75), (4, None)]


# Made-up log texts for the test: one per dialect and one cut short.
DICT_LOG = """------------------------------
Completed grapheme_root
{'loss': 0.5, 'val_loss': 0.75, 'val_accuracy': 0.8, 'time': 100, 'epochs': 10}
------------------------------
Completed vowel_diacritic
{'loss': 0.25, 'val_loss': 0.5, 'val_accuracy': 0.9, 'time': 50, 'epochs': 5}
------------------------------
Completed consonant_diacritic
{'loss': 0.1, 'val_loss': 6.3e-01, 'val_accuracy': 0.95, 'time': 25, 'epochs': 2}
"""
JSON_LOG = """------------------------------
train_hparams: {'patience': '16'}
------------------------------
{
    "val_loss": " 1.5 ",
    "val_grapheme_root_accuracy": "6.3e-01",
    "val_vowel_diacritic_accuracy": "0.9",
    "val_consonant_diacritic_accuracy": "0.8",
    "time": "3600",
    "epochs": "36"
}
script started: 2026-03-09 14:21:44
"""
CUT_LOG = "------------------------------\ntrain_hparams: {'patience': '16'}\nscript started: 2026-03-09 14:21:44\n"


def test_written_logs_read_back_to_the_last_epoch_statistics(spark, small):
    written = {r["file"]: r for r in experiments.write_run_logs(spark, small).collect()}
    last = {r["run_id"]: r for r in experiments.best_epoch(spark, small, best_only=False).collect()}
    assert written.keys() == last.keys()
    for run, r in written.items():
        b = last[run]
        assert (r["epochs"], r["val_loss"], r["val_grapheme_root_accuracy"], r["val_vowel_diacritic_accuracy"],
                r["val_consonant_diacritic_accuracy"]) == (b["epochs"], b["val_loss"], b["val_grapheme_root_accuracy"],
                                                          b["val_vowel_diacritic_accuracy"],
                                                          b["val_consonant_diacritic_accuracy"])


def test_report_ranks_every_row_by_numeric_loss(spark, small):
    rows = experiments.search_results_report(spark, small).collect()
    ordered = sorted(rows, key=lambda r: r["rank"])
    assert [r["rank"] for r in ordered] == list(range(1, len(rows) + 1))
    losses = [r["val_loss"] for r in ordered if r["val_loss"] is not None]
    assert losses == sorted(losses)
    assert all(r["val_loss"] is not None for r in ordered[:len(losses)])


def test_pending_trials_leave_out_logged_keys(spark, small):
    keys = experiments.run_keys(spark, small)
    pending = experiments.pending_trials(spark, small)
    forced = experiments.pending_trials(spark, small, force=True)
    assert forced.count() == keys.count() >= pending.count()
    logged = {r["path"].rsplit("/", 1)[-1] for r in experiments.TB.table(spark, small, "run_logs").collect()}
    assert all(f"{r['key']}-submission.log" not in logged for r in pending.collect())


def test_leaderboard_by_another_field_with_projection(spark, small):
    rows = H.leaderboard(experiments.scan_results(spark, small), k=3, by=None, order="time", descending=True,
                         fields=["time", "file"]).collect()
    assert [r["rank"] for r in rows] == [1, 2, 3] and rows[0].__fields__ == ["rank", "time", "file"]
    assert [r["time"] for r in rows] == sorted((r["time"] for r in rows), reverse=True)


def test_weighted_total_loss(spark, small):
    from glyphkit.operators import scoring as S
    scores = S.clean_scores(experiments.TB.scores(spark, small)).where(F.col("image_id").startswith("Train_"))
    labels = experiments.TB.labels(spark, small)
    plain = {(r["model"], r["head"]): r["loss"] for r in S.evaluate_heads(scores, labels).collect()}
    weights = {"grapheme_root": 0.5, "vowel_diacritic": 0.25, "consonant_diacritic": 0.25}
    weighted = {(r["model"], r["head"]): r["loss"] for r in S.evaluate_heads(scores, labels, weights=weights).collect()}
    for (model, head), loss in weighted.items():
        if head == "total":
            assert abs(loss - sum(w * plain[(model, h)] for h, w in weights.items())) < 1e-9


def brute_force_trials(rows):
    """Trials of each search by plain Python: options parsed with their text kept as written."""
    import itertools
    by_search: dict[str, dict] = {}
    for r in rows:
        value = json.loads(r["value"], parse_float=str, parse_int=str)
        by_search.setdefault(r["search"], {})[r["name"]] = value
    trials = set()
    multi = {}
    for search, params in by_search.items():
        names = sorted(params)
        choices, presets = [], {}
        for n in names:
            v = params[n]
            if isinstance(v, dict):
                presets[n] = {k: {pk: str(pv) for pk, pv in p.items()} for k, p in v.items()}
                choices.append(list(dict.fromkeys(v)))
            elif isinstance(v, list):
                choices.append(list(dict.fromkeys(str(x) for x in v)))
            else:
                choices.append([str(v)])
        multi[search] = sorted(n for n, c in zip(names, choices) if len(c) >= 2)
        for combo in itertools.product(*choices):
            trial = dict(zip(names, combo))
            for n, table in presets.items():
                for k, v in table[trial[n]].items():
                    trial.setdefault(k, v)
            trials.add((search, frozenset(trial.items())))
    return trials, multi


def test_grids_match_a_plain_python_expansion(spark, small):
    rows = experiments.TB.table(spark, small, "search_options").collect()
    want, multi = brute_force_trials(rows)
    got = {(r["search"], frozenset(r["params"].items())) for r in experiments.expand_grid(spark, small).collect()}
    assert got == want
    keys = {(r["search"], r["key"]): (r["name"], r["dir"]) for r in experiments.run_keys(spark, small).collect()}
    for search, params in want:
        d = dict(params)
        key = "-".join(f"{k}={v}".replace(" ", "") for k, v in sorted(d.items()))
        name = "_".join(f"{k}={d[k]}".replace(" ", "") for k in multi[search])
        group = "-".join(n for n in multi[search] if not n.startswith("~"))
        assert keys[(search, key)] == (name, f"logs/{search}/{group}/{name}")


def brute_force_pairs(file_field: str) -> dict[str, str]:
    stem = file_field.rsplit("/", 1)[-1]
    stem = stem[:-len("-submission.log")] if stem.endswith("-submission.log") else stem
    pairs: dict[str, str] = {}
    last = None
    for token in stem.split("-"):
        if "=" in token:
            name, value = token.split("=", 1)
            pairs.setdefault(name, value)
            last = name
        elif last is not None:
            pairs[last] = pairs[last] + "-" + token
    return pairs


def test_parameters_match_a_plain_python_split(spark, small):
    lines = experiments.TB.table(spark, small, "result_lines").collect()
    want = {}
    for r in lines:
        fields = r["line"].split(",")
        if r["line_no"] > 1 and len(fields) >= 7 and fields[6].strip():
            for name, value in brute_force_pairs(fields[6].strip()).items():
                want[(r["file"], r["line_no"], name)] = value
    got = {(r["source"], r["line_no"], r["name"]): r["value"] for r in experiments.params_from_names(spark, small).collect()}
    assert got == want
    report = {(r["source"], r["line_no"]): dict(r["params"]) for r in experiments.search_results_report(spark, small).collect()}
    for (source, line_no, name), value in want.items():
        assert report[(source, line_no)][name] == value


def test_collected_logs_match_a_plain_python_reading(spark, small):
    import re
    want = {}
    for r in experiments.TB.table(spark, small, "run_logs").collect():
        found = re.search(r'\{\s*"[^{}]*\}', r["value"], re.S)
        if found:
            m = {k: v.strip() for k, v in json.loads(found.group(0)).items()}
            want[r["path"]] = (int(float(m["time"])), int(float(m["epochs"])), float(m["val_loss"]),
                               *[float(m[f"val_{h}_accuracy"]) for h in ("grapheme_root", "vowel_diacritic",
                                                                          "consonant_diacritic")])
        elif "Completed " not in r["value"]:
            want[r["path"]] = (None,) * 6
    got = {r["file"]: tuple(r)[:6] for r in experiments.collect_run_logs(spark, small).collect()}
    for path, values in want.items():
        assert got[path] == values


def test_both_dialects_match_their_sql_statement(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from tests.compare import differences
    # Made-up logs for the test, one per dialect and one cut short.
    table = pa.table({"path": ["./logs/d-submission.log", "./logs/j-submission.log", "./logs/c-submission.log"],
                      "value": [DICT_LOG, JSON_LOG, CUT_LOG]})
    pq.write_table(table, str(tmp_path / "run_logs.parquet"))
    got = experiments.collect_run_logs(spark, str(tmp_path), out_dir=str(tmp_path / "out"))
    assert differences(got, str(tmp_path), experiments.COLLECT_RUN_LOGS_SQL) == []


def test_bare_ids_get_the_prefix(spark):
    from glyphkit.operators import scoring as S
    # Made-up decoded classes for the test.
    df = spark.createDataFrame([("m", "12", 1, 2, 3), ("m", "Test_3", 4, 5, 6)],
                               "model string, image_id string, grapheme_root int, vowel_diacritic int, "
                               "consonant_diacritic int")
    rows = {r["row_id"] for r in S.to_submission(df, bare_id_prefix="Test_").collect()}
    assert "Test_12_grapheme_root" in rows and "Test_3_vowel_diacritic" in rows and len(rows) == 6
