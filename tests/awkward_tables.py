"""Generate small input tables with frequent edge cases. All data, including the malformed JSON, is synthetic."""

import datetime
import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from foldbook.sources.tables import SCHEMAS, parse_schema

NOT_FINITE = [None, math.nan, math.inf, -math.inf]
TEXTS = [None, "", " ", "web", "Web", "web ", "café", "café", "\U0001f600", "～"]
RUNS = [f"run{index}" for index in range(160)]
METRICS = ["rmse", "f1", "recallByLabel:1.0", "falsePositiveRateByLabel:0.0", "maeish"]
EDGE_CASE_KEYS = [
    *(
        "k",
        "",
        "/",
        ":",
        "eval/",
        "Eval/f1",
        "eval/rmse ",
        "a/b/mae:-2.5",
        "a:1/b",
        "x:1:2",
        "x:1.",
        "x:1e3",
        "x:3\n",
    ),
    *(
        "eval/areaUnderROC",
        "eval/f1Measure",
        "eval/meanAveragePrecision",
        "eval/fMeasureByLabel:x/y:1",
    ),
    *(
        f"eval/{name}MeasureByLabel:{label}"
        for name in ("f", "f1")
        for label in ("1", "1.0", "-1.0", "10.0", "")
    ),
]
ATTRIBUTES = [
    None,
    "",
    "1",
    " -2.5 ",
    "+.5e1",
    "3.",
    "3d",
    "1,5",
    "NaN",
    "Infinity",
    "0x1p3",
    "1\n",
]
# Synthetic evaluation reports that are truncated, malformed or have an unexpected structure.
EDGE_CASE_EVALS = [
    *(
        None,
        "",
        "null",
        "3",
        "[]",
        "{}",
        '{"valid": {"rmse": [1, 2',
        '{"valid": {"rmse": [9]}} tail',
    ),
    *(
        "{'valid': {'rmse': [9]}}",
        '[{"valid": {"rmse": [9]}}]',
        '{"valid": {"rmse": [9]}, "train": 1}',
    ),
    *(
        '{"valid": {"rmse": [9]}, "train": null}',
        '{"a/b": {"c": [1]}, "a": {"b/c": [2]}}',
    ),
    '{"\\u0076alid": {"auc": []}}',
]


class _RowGenerator(random.Random):
    def mostly(self, default, *edge_cases, share=0.12):
        return self.choice(edge_cases) if self.random() < share else default

    def some(self, factory, max_size):
        return [factory() for _ in range(self.randint(0, max_size))]

    def run_id(self):
        return self.mostly(
            self.choice(RUNS), RUNS[0], RUNS[0], RUNS[0], "stranger", share=0.3
        )

    def instant(self):
        midnight = datetime.datetime(2025, 4, 2, tzinfo=datetime.UTC)
        return midnight + datetime.timedelta(
            microseconds=self.mostly(self.randint(-2 * 10**11, 2 * 10**11), 0, -1)
        )

    def number(self, *choices):
        return self.mostly(float(self.choice(choices)), -0.0, *NOT_FINITE)

    def numbers(self, max_samples):
        values = [
            float(value)
            for value in self.sample(
                range(max_samples + 2), self.randint(0, max_samples)
            )
        ]
        return self.mostly(
            values + self.mostly([], [-0.0], [-0.0], [1.0], *[[v] for v in NOT_FINITE]),
            None,
            [],
        )

    def weight(self):
        return self.mostly(
            self.choice([None, 0.25, 0.5, 0.75, 3.0]), 0.0, -1.0, 250.0, *NOT_FINITE
        )

    def prediction(self, index, **columns):
        id_fields = {"pred_id": index * 3 - 500, "run_id": self.run_id()}
        id_fields["example_id"] = self.choice([-65, -1, 0, 1, 63, 64])
        return {
            **id_fields,
            "segment": self.choice(TEXTS),
            "scored_at": self.instant(),
            **columns,
        }

    def log(self, index, **columns):
        return {
            "seq": index * 7 - 100,
            "run_id": self.run_id(),
            "logged_at": self.instant(),
            **columns,
        }

    def regression_preds(self, index):
        label, prediction = (self.number(0, 0, 1.5, -2, 40) for _ in range(2))
        return self.prediction(
            index, label=label, prediction=prediction, weight=self.weight()
        )

    def binary_preds(self, index):
        label = self.number(0, 0, 0, 1, 1, 1, 2)
        score = self.number(0, 0.5, -3, 1e300, self.random(), self.random())
        return self.prediction(index, label=label, score=score, weight=self.weight())

    def multiclass_preds(self, index):
        edge_case_labels = (-1.0, 0.5, 99.0, 1.2e7, 1e16, 5e-4, 2e-5)
        label, prediction = (
            self.mostly(self.number(0, 1, 2), *edge_case_labels) for _ in range(2)
        )
        probs = self.mostly(
            self.some(lambda: self.number(0, 0.25, 1, 1.5, self.random()), 4), None
        )
        return self.prediction(
            index,
            label=label,
            prediction=prediction,
            probability=probs,
            weight=self.weight(),
        )

    def multilabel_preds(self, index):
        return self.prediction(index, label=self.numbers(3), prediction=self.numbers(3))

    def ranking_preds(self, index):
        return self.prediction(
            index, label=self.numbers(14), prediction=self.numbers(25)
        )

    def training_rows(self, index):
        return {
            "row_id": index * 3 - 500,
            "account_id": self.choice([None, -4, 1, 1, 2**40, index]),
            "fold": self.mostly(self.choice([0, 2]), None, -1, 3),
            "y_class": self.mostly(self.number(0, 1, 2), float(index), share=0.01),
        }

    def searches(self, index):
        def make_grid_axis():
            choices = self.mostly(
                [self.choice(TEXTS) for _ in range(self.randint(1, 3))], None, []
            )
            return self.mostly(
                {"param": self.choice(TEXTS), "choices": choices}, None, share=0.05
            )

        return {
            "search_id": index,
            "project": self.choice(TEXTS),
            "created_at": self.instant(),
            "eval_family": "regression",
            "metric_name": self.choice(METRICS),
            "num_folds": self.mostly(2, 0, 1, 1, 3, share=0.3),
            "grid": self.some(make_grid_axis, 3),
        }

    def run_events(self, index):
        event = self.log(index)
        run_index = RUNS.index(event["run_id"]) if event["run_id"] in RUNS else 0
        return {
            **event,
            "run_id": RUNS[run_index],
            "project": self.choice(TEXTS[:3]),
            "run_role": self.mostly("trial", "refit", "refit", "single", share=0.3),
            "search_id": self.mostly(run_index // 12, None, 0, 999),
            "fold": self.mostly(run_index % 2, None, -1, 2),
            "candidate": self.mostly(run_index // 2 % 3, None, -1, 40),
            "tags": self.mostly(
                self.some(lambda: self.choice(["best", "Best", None]), 2), None
            ),
            "notes": self.choice(TEXTS),
            "status": self.mostly(
                "finished", "running", "failed", "Finished", share=0.3
            ),
        }

    def metric_log(self, index):
        key = self.mostly(
            self.choice(["eval/", "train/"]) + self.choice(METRICS),
            *EDGE_CASE_KEYS,
            share=0.3,
        )
        value = self.number(0, 0.1, 0.2, 0.3, round(self.random(), 3))
        return self.log(
            index,
            step=self.mostly(self.randint(-2, 60), None),
            metric_key=key,
            metric_value=value,
        )

    def settings(self, values):
        def make_entry():
            name = self.choice(
                [
                    None,
                    "depth",
                    "Depth",
                    "metricName",
                    "evalMetric",
                    "symmetric",
                    "num_boosted_rounds",
                ]
            )
            return self.mostly({"name": name, "setting": self.choice(values)}, None)

        return self.mostly(self.some(make_entry, 4), None)

    def param_dumps(self, index):
        def make_stage():
            uid = self.choice(
                [None, "", "_x", "Scaler", "Scaler_1", "Scaler_2_b", "Tree_1"]
            )
            return self.mostly(
                {
                    "class_name": self.choice(TEXTS[:5]),
                    "uid": uid,
                    "params": self.settings(TEXTS),
                },
                None,
            )

        kind = self.choice(["model", "model", "evaluator", "Model"])
        path = self.choice([*TEXTS, "\t", " /m "])
        return self.log(
            index, kind=kind, stages=self.some(make_stage, 4), saved_path=path
        )

    def boosting_logs(self, index):
        def make_metric_value():
            return self.mostly(
                self.choice([1, 2, 2.5, 1e-7, self.random()]), None, "3", True, [1]
            )

        def make_history():
            return self.mostly(
                self.some(make_metric_value, 12),
                4,
                0.5,
                None,
                "5",
                "[1]",
                False,
                {"deep": 1},
            )

        datasets = self.sample(["train", "valid", 'h.o "ü"', ""], self.randint(1, 3))
        evals = {
            name: {
                key: make_history() for key in self.sample(["rmse", "auc", "AUC"], 2)
            }
            for name in datasets
        }
        attributes = self.settings(ATTRIBUTES)
        return self.log(
            index,
            hook=self.mostly("iteration", "end", "end", "other", share=0.3),
            epoch=self.mostly(self.randint(0, 9), None, share=0.4),
            evals=self.mostly(json.dumps(evals), *EDGE_CASE_EVALS, share=0.25),
            model_attrs=attributes,
        )


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write an input table's rows to a single Parquet file, filling missing columns with nulls."""
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(parse_schema(SCHEMAS[name]))), path
    )


def write(output_dir: Path, seed: int = 0) -> None:
    generator = _RowGenerator(seed)
    row_counts = {"searches": 25, "run_events": 500, "metric_log": 6000}
    for name in (name for name in SCHEMAS if hasattr(generator, name)):
        rows = [
            getattr(generator, name)(index)
            for index in range(row_counts.get(name, 1000))
        ]
        if name not in ("searches", "training_rows"):
            rows += generator.choices(rows, k=len(rows) // 8)
        generator.shuffle(rows)
        write_table(output_dir / f"{name}.parquet", name, rows)
