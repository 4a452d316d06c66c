"""Rebuild stage definitions and per-dataset tracking of stage status and settings."""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame

from hearthline.errors import MissingInputError
from hearthline.months import MonthRange
from hearthline.plans.stages import AnalysisConfig
from hearthline.runtime.filesystem import read_marker, write_marker
from hearthline.sinks.outputs import Output

# Stages in execution order, with the tables each one writes. The next stage reads the last table listed.
STAGE_TABLES = {
    "combine": ("combined",),
    "rates": ("with_rates",),
    "clean": ("cleaned",),
    "districts": ("mapped",),
    "outliers": ("flagged", "filtered"),
    "features": ("features",),
    "summaries": ("summaries",),
}
STAGES = tuple(STAGE_TABLES)
OPTIONAL_STAGE = "districts"
# Tables that no downstream stage reads, mapped to the stage that writes them.
AUXILIARY_TABLES = {"malformed_lines": "combine", "starter": "clean"}


class Progress:
    """Tracks which of a dataset's stages are finished or stale (partially written or older than their input)."""

    def __init__(self, output: Output) -> None:
        self.output = output
        self._path = f"{output.root}/progress/{output.dataset.name}.json"
        self._states = read_marker(output.spark, self._path) or {}

    def is_finished(self, stage: str) -> bool:
        """Return whether the stage completed on its current input and its tables still exist."""
        return self._states.get(stage) == "finished" and all(
            map(self.output.has_table, STAGE_TABLES[stage])
        )

    def input_of(self, stage: str) -> DataFrame:
        """Read the upstream table for `stage`, falling back one stage if the optional stage did not run."""
        index = STAGES.index(stage)
        upstream_stages = [STAGES[index - 1]] + (
            [STAGES[index - 2]] if STAGES[index - 1] == OPTIONAL_STAGE else []
        )
        for upstream_stage in upstream_stages:
            table = STAGE_TABLES[upstream_stage][-1]
            if self._states.get(upstream_stage) != "stale" and self.output.has_table(
                table
            ):
                return self.output.read_table(table)
        raise MissingInputError(
            f"stage '{stage}' finds no finished {self.output.dataset.name} table under {self.output.root}: "
            f"run stage '{upstream_stages[-1]}' first"
        )

    def current_table(self, name: str) -> DataFrame:
        """Read a saved table, raising `MissingInputError` if its stage is stale."""
        stage = next(
            (stage for stage, tables in STAGE_TABLES.items() if name in tables),
            AUXILIARY_TABLES.get(name),
        )
        if self._states.get(stage) == "stale":
            raise MissingInputError(
                f"{self.output.dataset.name} table '{name}' is stale: run stage '{stage}' first"
            )
        return self.output.read_table(name)

    def configure(self, stage: str, settings: object) -> None:
        """Set the settings for a stage's next run. Tables built with different settings become stale."""
        settings_json = json.dumps(settings)
        key = f"{stage} settings"
        if self._states.get(key, settings_json) != settings_json:
            self.mark_stale_from(stage)
        self._states[key] = settings_json

    def settings(self, stage: str) -> Any:
        """Return the settings from a stage's last run."""
        return json.loads(self._states[f"{stage} settings"])

    def rules(self) -> AnalysisConfig:
        """Return the analysis config used by the finished rebuild."""
        return AnalysisConfig(
            self.settings("clean"),
            *self.settings("outliers"),
            self.settings("summaries"),
        )

    def mark_stale_from(self, stage: str) -> None:
        """Mark a stage and all downstream stages as stale. This also abandons any incremental load in progress."""
        self._record(
            {**dict.fromkeys(STAGES[STAGES.index(stage) :], "stale"), "adding": None}
        )

    def mark_finished(self, stage: str) -> None:
        """Record that a stage has written all its tables and reports."""
        self._record({stage: "finished"})

    def stages_to_extend(self, month: str) -> list[str]:
        """Return the stages to run for an incremental load of `month`.

        Raises if the rebuild is unfinished, unless the cause is an interrupted load of the same month.
        """
        rebuild_label = (
            f"the {self.output.dataset.name} rebuild under {self.output.root}"
        )
        if pending_load := self._states.get("adding"):
            if pending_load["month"] != month:
                raise MissingInputError(
                    f"{rebuild_label} was stopped while adding {pending_load['month']}: add that month first"
                )
            return pending_load["stages"]
        finished_stages = [stage for stage in STAGES if self.is_finished(stage)]
        if missing_stages := [
            stage for stage in STAGES if stage not in (*finished_stages, OPTIONAL_STAGE)
        ]:
            raise MissingInputError(
                f"{rebuild_label} is not finished: run stage '{missing_stages[0]}' first"
            )
        return finished_stages

    def start_extending(self, month: str, stages: Sequence[str]) -> None:
        """Record the start of an incremental load of `month` into `stages`. All tables are stale until it finishes."""
        self._record(
            {
                **dict.fromkeys(STAGES, "stale"),
                "adding": {"month": month, "stages": list(stages)},
            }
        )

    def finish_extending(self, months: MonthRange) -> None:
        """Record in a single write that the incrementally loaded stages are finished and now cover `months`."""
        settings_json = json.dumps(
            [months.first, months.last, self.settings("combine")[-1]]
        )
        finished_states = dict.fromkeys(self._states["adding"]["stages"], "finished")
        self._record(
            {**finished_states, "combine settings": settings_json, "adding": None}
        )

    def _record(self, updates: dict[str, Any]) -> None:
        self._states |= updates
        write_marker(self.output.spark, self._path, self._states)
