"""The study preset: which indicators and which years the zones keep.

Every operator takes its keys and indicators as parameters; this module only
names the defaults of the life-expectancy and mortality study.
"""

from __future__ import annotations

from dataclasses import dataclass

# The six study indicators, exactly as the panel names them.
STUDY_INDICATORS = (
    "Life expectancy at birth, female (years)",
    "Life expectancy at birth, male (years)",
    "Life expectancy at birth, total (years)",
    "Mortality rate, adult, female (per 1,000 female adults)",
    "Mortality rate, adult, male (per 1,000 male adults)",
    "Number of infant deaths",
)

LIFE_EXPECTANCY_FEMALE = STUDY_INDICATORS[0]
LIFE_EXPECTANCY_MALE = STUDY_INDICATORS[1]
LIFE_EXPECTANCY_TOTAL = STUDY_INDICATORS[2]
POPULATION = "Population, total"

ENTITY = "country_name"
ENTITY_CODE = "country_code"
INDICATOR = "indicator_name"
INDICATOR_CODE = "indicator_code"
REFINED_KEY = "Country"
MEASURE_PREFIX = "Avg "


def measure_name(indicator: str) -> str:
    """Refined column name of an indicator's average."""
    return MEASURE_PREFIX + indicator


@dataclass(frozen=True)
class StudySpec:
    """Keys, indicators and window of a zone build.

    ``key_positions`` are the positions of the entity and indicator columns
    in the raw panel; the window is the ``years`` columns ending
    ``skip_last`` columns before the last one. ``names`` pins the refined
    columns; when None they are the study indicators present in the data.
    """

    indicators: tuple[str, ...] = STUDY_INDICATORS
    key_positions: tuple[int, int] = (0, 2)
    years: int = 11
    skip_last: int = 1
    include_last: bool = False
    fill: float | None = 0.0
    names: tuple[str, ...] | None = None


DEFAULT_SPEC = StudySpec()
