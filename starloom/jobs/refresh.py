"""Full refresh jobs. Each runs its steps on a single draft and publishes it if all succeed.

Dense ids change when members are added, so a star schema and its marts are only consistent if they
come from the same refresh; ``refresh_all`` and ``refresh_from_csv`` publish them as one version.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from starloom.jobs import raw_load
from starloom.jobs.mart_build import check_marts, write_marts
from starloom.jobs.star_build import (
    check_star,
    forget_star,
    write_dimensions,
    write_fact,
)
from starloom.operators.staging import temporary_staging
from starloom.plans.marts import MART_INPUTS
from starloom.schemas import RAW_TABLE, STAR_TABLES, require_columns
from starloom.sources.warehouse import Draft, Version, Warehouse
from starloom.star import StarSchema

logger = logging.getLogger(__name__)

Steps = dict[str, Callable[[Draft], None]]
StepListener = Callable[[str], None]


def refresh_raw(
    warehouse: Warehouse,
    folder: str,
    expected: DataFrame | None = None,
    numbered: bool = False,
) -> Version:
    """Reload the raw table from the CSV files in ``folder``; see ``raw_load.read_deliveries``."""
    return run_steps(warehouse, _raw_steps(folder, expected, numbered))


def refresh_star(
    warehouse: Warehouse,
    raw: DataFrame,
    run_id: str | None = None,
    manifest: DataFrame | None = None,
) -> Version:
    """Rebuild the star schema and quarantine from ``raw``, and drop the stale marts.

    If a source ``manifest`` is given, incomplete and duplicate files are quarantined.
    """
    return run_steps(warehouse, _star_steps(lambda draft: raw, manifest), run_id)


def refresh_marts(warehouse: Warehouse, star: StarSchema) -> Version:
    """Rebuild the marts from ``star``, whose tables must match their declared schemas.

    If ``star`` belongs to this warehouse and is replaced concurrently, the marts are not published.
    """
    for table in MART_INPUTS:
        require_columns(star.table(table), STAR_TABLES[table], table)

    def rebuild_marts(draft: Draft) -> None:
        if star.version is not None:
            draft.rely_on(star.version, MART_INPUTS)
        write_marts(draft, star)

    return run_steps(warehouse, {"marts": rebuild_marts})


def refresh_all(
    warehouse: Warehouse,
    raw: DataFrame,
    run_id: str | None = None,
    after_step: StepListener | None = None,
) -> Version:
    """Rebuild the star schema and marts from ``raw``."""
    steps = {**_star_steps(lambda draft: raw), **_mart_steps()}
    return run_steps(warehouse, steps, run_id, after_step)


def refresh_from_csv(
    warehouse: Warehouse,
    folder: str,
    expected: DataFrame | None = None,
    run_id: str | None = None,
    total_rows: int | None = None,
    numbered: bool = False,
) -> Version:
    """Rebuild the raw table, star schema and marts, each from the previous step's stored output.

    If ``total_rows`` is set, the refresh fails unless the accepted files have exactly that many rows.
    """
    steps = _raw_steps(folder, expected, numbered)
    if total_rows is not None:
        steps["row gate"] = lambda draft: raw_load.require_row_count(
            _read_raw_table(draft), total_rows
        )
    return run_steps(
        warehouse, {**steps, **_star_steps(_read_raw_table), **_mart_steps()}, run_id
    )


def run_steps(
    warehouse: Warehouse,
    steps: Steps,
    run_id: str | None = None,
    after_step: StepListener | None = None,
) -> Version:
    """Run the steps in order and publish. On failure, readers still see the previous version.

    With a ``run_id``, the draft is checkpointed after each step, and a restart with the same id and
    input skips completed steps. ``after_step`` is called with each step's name after it runs.
    """
    draft = warehouse.draft(run_id)
    for name, step in steps.items():
        if draft.has_finished(name):
            logger.info("step %s: kept from an earlier attempt", name)
            continue
        with temporary_staging():
            step(draft)
        logger.info("step %s: done", name)
        if run_id is not None:
            draft.save(run_id, name)
        if after_step is not None:
            after_step(name)
    return draft.publish()


def _read_raw_table(draft: Draft) -> DataFrame:
    return draft.read(RAW_TABLE)


def _raw_steps(folder: str, expected: DataFrame | None, numbered: bool) -> Steps:
    return {"raw": lambda draft: raw_load.write_raw(draft, folder, expected, numbered)}


def _star_steps(
    get_raw: Callable[[Draft], DataFrame], manifest: DataFrame | None = None
) -> Steps:
    def prepare_rebuild(draft: Draft) -> None:
        forget_star(draft)
        if manifest is not None:
            raw_load.hold_files(draft, get_raw(draft), manifest)

    def get_accepted_rows(draft: Draft) -> DataFrame:
        raw = get_raw(draft)
        return raw if manifest is None else raw_load.without_held_files(draft, raw)

    return {
        "admission": prepare_rebuild,
        "dimensions": lambda draft: write_dimensions(draft, get_accepted_rows(draft)),
        "fact": lambda draft: write_fact(draft, get_accepted_rows(draft)),
        "star checks": check_star,
    }


def _mart_steps() -> Steps:
    return {
        "marts": lambda draft: write_marts(draft, draft.star),
        "mart checks": check_marts,
    }
