"""A training callback that logs boosted-tree training progress as ``boosting_logs`` rows.

These trainers invoke their callbacks on executors, where there is no Spark session. The callback
therefore only writes small Parquet files to a shared directory. ``foldbook.tracking.ingest.ingest_boosting``
converts the files of any number of runs into metric rows, and ``foldbook.streaming.logs.LearningCurves``
consumes them as a stream.
"""

from __future__ import annotations

import datetime
import math
import time
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem

from foldbook.operators.curves import END_HOOK, ITERATION_HOOK, START_HOOK
from foldbook.tracking.stages import serialize_param_value
from foldbook.tracking.tracker import next_seq

try:
    from xgboost.callback import TrainingCallback
except ImportError:
    TrainingCallback = object

_SCHEMA = pa.schema(
    {
        "seq": pa.int64(),
        "run_id": pa.string(),
        "logged_at": pa.timestamp("us", "UTC"),
        "hook": pa.string(),
        "epoch": pa.int32(),
        "evals": pa.string(),
        "model_attrs": pa.list_(
            pa.struct({"name": pa.string(), "setting": pa.string()})
        ),
    }
)


class BoostingCallback(TrainingCallback):
    """Logs one training run to ``folder``, an absolute path or URI accessible to all executors.

    Each iteration record contains the full history, so writes are throttled to one per ``interval_seconds``
    without losing points. Multiple workers may log the same run: steps are deduplicated on ingestion.
    The run starts before the first round, with the given ``name``, ``project``, ``tags`` and ``notes``.
    """

    def __init__(
        self,
        folder: str,
        run_id: str | None = None,
        *,
        name: str | None = None,
        project: str | None = None,
        tags: Sequence[str] = (),
        notes: str | None = None,
        interval_seconds: float = 10.0,
    ):
        super().__init__()
        self._opening = {
            "name": name,
            "project": project,
            "tags": serialize_param_value(list(tags)),
            "notes": notes,
        }
        self.folder = folder
        self.run_id = run_id or uuid.uuid4().hex[:12]
        self.interval_seconds = interval_seconds
        self._unwritten: tuple[int, Mapping] | None = None
        self._written_at = -math.inf

    def before_training(self, model: Any) -> Any:
        """Write the start event, so the run is recorded even if training fails immediately."""
        attributes = [
            {"name": name, "setting": setting}
            for name, setting in self._opening.items()
        ]
        self._write(hook=START_HOOK, model_attrs=attributes)
        return model

    def after_iteration(
        self, model: Any, epoch: int, evals_log: Mapping[str, Mapping[str, Any]]
    ) -> bool:
        """Record the ``{dataset: {metric: values}}`` history. Never requests early stopping."""
        self._unwritten = (epoch, evals_log)
        if time.monotonic() - self._written_at >= self.interval_seconds:
            self._write_iteration()
        return False

    def after_training(self, model: Any) -> Any:
        """Flush any pending iteration, then write the end event with the model's attributes and final round."""
        if self._unwritten:
            self._write_iteration()
        attributes = [
            {"name": name, "setting": str(value)}
            for name, value in model.attributes().items()
        ]
        self._write(
            hook=END_HOOK, epoch=model.num_boosted_rounds() - 1, model_attrs=attributes
        )
        return model

    def _write_iteration(self) -> None:
        epoch, evals_log = self._unwritten
        self._write(
            hook=ITERATION_HOOK, epoch=epoch, evals=serialize_param_value(evals_log)
        )
        self._unwritten, self._written_at = None, time.monotonic()

    def _write(self, **columns: Any) -> None:
        row = {
            "seq": next_seq(),
            "run_id": self.run_id,
            "logged_at": datetime.datetime.now(datetime.UTC),
            **columns,
        }
        fs, folder = FileSystem.from_uri(self.folder)
        fs.create_dir(folder)
        # Write to a dot-prefixed file, which Spark ignores, then rename it so readers never see a partial file.
        filename = f"{uuid.uuid4().hex}.parquet"
        pq.write_table(
            pa.Table.from_pylist([row], _SCHEMA), f"{folder}/.{filename}", filesystem=fs
        )
        fs.move(f"{folder}/.{filename}", f"{folder}/{filename}")
