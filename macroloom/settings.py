"""Default series and job settings."""

from dataclasses import dataclass, field
from datetime import date

# The default series, in the column order of the wide monthly table.
DEFAULT_SERIES = (
    "DGS10",
    "DGS2",
    "TB3MS",
    "FEDFUNDS",
    "CPIAUCSL",
    "CPILFESL",
    "UNRATE",
    "NROU",
    "INDPRO",
    "USREC",
    "M2SL",
    "MORTGAGE30US",
    "GDPC1",
    "VIXCLS",
    "UMCSENT",
    "PAYEMS",
    "WALCL",
    "T10Y2Y",
)

# The series in the standard research extract, in alphabetical order.
RESEARCH_SERIES = ("CPIAUCSL", "DGS10", "DGS2", "FEDFUNDS", "GDPC1", "UNRATE")

# Forward-fill window in months, including the observation month. Other series default to 1.
FORWARD_FILL_MONTHS = {"GDPC1": 3}

HISTORY_START = date(1945, 1, 1)

# Statistics API endpoints.
METADATA_ENDPOINT = "series"
OBSERVATIONS_ENDPOINT = "series/observations"

# The database whose statements the usage reports cover.
RESEARCH_DATABASE = "research"


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of observation dates to load."""

    start: date = HISTORY_START
    end: date = field(default_factory=date.today)

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the range starts on {self.start}, after its end on {self.end}"
            )
