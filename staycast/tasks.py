"""Prediction task definitions, including label rules and evaluation settings."""

import hashlib
import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report modes: evaluate every row, rows at fixed offsets from the end of a stay, or each stay's peak risk.
EPISODIC = "episodic"
LANDMARK = "landmark"
PEAK = "peak"

# Clinical directions: act when the risk is at or above the threshold, or when it is below.
ABOVE, BELOW = "above", "below"

# Source table category values matched by the label rules.
ICU = "icu"
INVASIVE_VENTILATION = "imv"
DIED = "expired"
LONG_TERM_ACUTE_CARE = "ltach"
SEPSIS_ANTIBIOTIC = "sepsis_antibiotic"


@dataclass(frozen=True)
class SepsisCriteria:
    """Parameters of the Adult Sepsis Event definition. See :mod:`staycast.operators.sepsis` for how they are used."""

    window_days: int = 2
    treatment_days: int = 4
    community_days: int = 2
    fold_change: float = 2.0
    lactate_mmol_l: float = 2.0
    bilirubin_mg_dl: float = 2.0
    platelets_per_nl: float = 100.0
    parenteral_routes: Sequence[str] = ("iv", "im")
    excusing_discharges: Sequence[str] = (
        DIED,
        "hospice",
        "other_hospital",
        "acute_care_hospital",
    )


def _canonicalize(value: object) -> object:
    """Normalize settings so that category order and numeric type (6 versus 6.0) do not affect the result."""
    if isinstance(value, dict):
        return {key: _canonicalize(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return sorted(set(value))
    return float(value) if isinstance(value, int) else value


@dataclass(frozen=True)
class Task:
    """A prediction task applied to every eligible stay, once or repeatedly.

    Its label rules are the outcome ``categories``, the ``horizon_hours`` within which the outcome must occur, and the
    ``sepsis`` criteria. Rules that do not apply to the task are None.
    """

    name: str
    question: str
    threshold: float
    report_mode: str = EPISODIC
    direction: str = ABOVE
    categories: Sequence[str] | None = None
    horizon_hours: float | None = None
    sepsis: SepsisCriteria | None = None

    @property
    def rules(self) -> dict:
        """The label rules as a JSON-serializable dict."""
        settings = asdict(self)
        return {
            name: settings[name]
            for name in ("categories", "horizon_hours", "sepsis")
            if settings[name] is not None
        }

    def with_rules(self, overrides: Mapping) -> "Task":
        """Return a copy with ``overrides`` applied to its :attr:`rules`. Raise if the task has no such rule."""
        if not set(overrides) <= set(self.rules) or isinstance(
            overrides.get("categories"), str
        ):
            raise ValueError(
                f"the label rules {dict(overrides)} do not fit those of '{self.name}', {self.rules}"
            )
        nested_overrides = (
            {"sepsis": replace(self.sepsis, **overrides["sepsis"])}
            if "sepsis" in overrides
            else {}
        )
        return replace(self, **{**overrides, **nested_overrides})

    @property
    def digest(self) -> str:
        """A hash of the task definition, including label rules. Reports store it and are pooled only if it matches."""
        definition = _canonicalize(asdict(replace(self, question="")))
        return hashlib.sha256(
            json.dumps(definition, sort_keys=True).encode()
        ).hexdigest()


# Default tasks, run when none are specified.
TASKS = (
    Task(
        "mortality",
        "Each morning in the ICU: will the patient die in hospital?",
        0.95,
        LANDMARK,
        categories=(DIED,),
    ),
    Task(
        "ltach",
        "Each morning in the ICU: will the patient leave for long-term acute care?",
        0.5,
        LANDMARK,
        categories=(LONG_TERM_ACUTE_CARE,),
    ),
    Task(
        "extubation",
        "At the first extubation: will the patient soon be ventilated again?",
        0.15,
        categories=(INVASIVE_VENTILATION,),
        horizon_hours=24,
    ),
    Task(
        "sepsis",
        "Each hour, on any ward: is the first sepsis antibiotic imminent?",
        0.1,
        PEAK,
        categories=(SEPSIS_ANTIBIOTIC,),
        horizon_hours=6,
    ),
    Task(
        "readmission",
        "On first leaving the ICU: will the patient return in this stay?",
        0.2,
        categories=(ICU,),
    ),
)

# This task is opt-in because it requires four additional source tables.
SEPSIS_SURVEILLANCE = Task(
    "sepsis_surveillance",
    "Each hour, on any ward: is sepsis by the surveillance definition imminent?",
    0.1,
    PEAK,
    horizon_hours=6,
    sepsis=SepsisCriteria(),
)
KNOWN_TASKS = (*TASKS, SEPSIS_SURVEILLANCE)


def select_tasks(names: str | Iterable[str] | None = None) -> list[Task]:
    """Return the named tasks, or the defaults if ``names`` is None. Raise ValueError for an unknown name."""
    if names is None:
        return list(TASKS)
    requested_names = {names} if isinstance(names, str) else set(names)
    known_names = get_task_names(KNOWN_TASKS)
    if not requested_names or not requested_names <= set(known_names):
        raise ValueError(
            f"unknown task {sorted(requested_names - set(known_names))}; choose from {known_names}"
        )
    return [task for task in KNOWN_TASKS if task.name in requested_names]


def filter_tasks_by_mode(*modes: str, among: Sequence[Task] = TASKS) -> list[Task]:
    """Return the tasks whose report mode is one of ``modes``."""
    return [task for task in among if task.report_mode in modes]


def get_task_names(tasks: Iterable[Task]) -> list[str]:
    """Return the task names in input order."""
    return [task.name for task in tasks]


def is_in_tasks(tasks: Iterable[Task]) -> Column:
    """Return a predicate matching rows that belong to the given tasks."""
    return F.col("task").isin(get_task_names(tasks))


def get_task_setting(field_name: str, tasks: Sequence[Task] = TASKS) -> Column:
    """Look up a field of each row's task, such as its threshold. The result is null for tasks not in ``tasks``."""
    cases = [
        F.when(F.col("task") == task.name, F.lit(getattr(task, field_name)))
        for task in tasks
    ]
    return F.coalesce(*cases)
