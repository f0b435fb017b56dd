"""Column names and fixed vocabularies shared by the jobs."""

from __future__ import annotations

# Archive-name prefixes of the four movement feeds and the feed each one carries.
FEED_PREFIXES = {"c9a": "ARRIVED", "7cd": "DUE", "689": "IN_PORT", "024": "DEPARTED"}

# The fourteen field tags a feed record may carry, in table order.
FEED_FIELDS = [
    "VESSEL_NAME", "CALL_SIGN", "SHIP_TYPE", "AGENT_NAME", "ARRIVAL_TIME", "CURRENT_LOCATION",
    "REMARK", "ETA", "LAST_PORT", "PASI", "IMO_NO", "FLAG", "ATD_TIME", "LAST_BERTH",
]

# Feed time formats: which tag holds each feed's event time and how it is written.
FEED_TIME = {
    "ARRIVED": ("ARRIVAL_TIME", "dd/MM/yyyy HH:mm"),
    "DUE": ("ETA", "yyyy/MM/dd HH:mm"),
    "IN_PORT": ("ARRIVAL_TIME", "yyyy/MM/dd HH:mm"),
    "DEPARTED": ("ATD_TIME", "dd/MM/yyyy HH:mm"),
}

# Model features of the delay forecast.
NUMERIC_FEATURES = ["Length", "Beam", "GT"]
CATEGORICAL_FEATURES = ["ARRIVED_SHIP_TYPE", "ARRIVED_AGENT_NAME", "DUE_LAST_PORT", "IN_PORT_IMO_NO"]


def experiment_indicators() -> list[str]:
    """The 40 indicator columns of the planning experiment, in table order.

    Throughput, tardiness and waiting at two ratios and four thresholds, then value at
    risk and conditional value at risk at two ratios and four levels ('p' is a decimal
    point in the names).
    """
    ratios = ["0p5", "1p0"]
    names = [f"{m}_R{r}_T{t}" for m in ("TP", "TE", "WT") for r in ratios for t in (0, 5, 10, 15)]
    names += [f"{m}_R{r}_E{e}" for m in ("Var", "Cvar") for r in ratios for e in ("0p2", "0p5", "0p8", "0p9")]
    return names


INDICATORS = experiment_indicators()

BASELINE_MODEL = "DM(ETA)"
