"""Feature specifications: which attribute, which aggregate, which lookback window.

A job asks for attributes (each continuous or categorical), aggregates and
windows; their cross product, or an explicit list such as a feature dictionary,
becomes a list of :class:`Feature` records.  Validation happens here, on the
driver, before any Spark job runs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The nine aggregates a job may request by name.
CORE_AGGREGATES = ("count", "sum", "mean", "min", "max", "stddev", "skew", "first", "last")
# Further aggregates: geometric mean, least-squares trend per day, value changes,
# and the time of the latest fact (for recency and as-of lookups).
EXTRA_AGGREGATES = ("geomean", "gradient", "num_flips", "last_time")
AGGREGATE_ALIASES = {"std_dev": "stddev", "slope": "gradient"}
ALL_AGGREGATES = CORE_AGGREGATES + EXTRA_AGGREGATES

# Aggregates that only make sense for numbers; a categorical attribute still
# gets the column, always null.
NUMERIC_AGGREGATES = ("sum", "mean", "min", "max", "stddev", "skew", "geomean", "gradient")
# Aggregates whose value for an empty window is 0 rather than null.
ZERO_WHEN_EMPTY = ("count", "num_flips")

CONTINUOUS = "continuous"
CATEGORICAL = "categorical"


class SpecError(ValueError):
    """A job specification that cannot run."""


@dataclass(frozen=True)
class Window:
    """A lookback of ``n`` calendar months or days, open at both ends.

    Unit ``all`` is the whole history before the label time.
    """

    n: int
    unit: str = "month"

    def __post_init__(self):
        if self.unit not in ("month", "day", "all"):
            raise SpecError(f"unknown window unit {self.unit!r}")
        if self.unit != "all" and int(self.n) < 1:
            raise SpecError(f"window must be at least 1, got {self.n}")

    @property
    def bounded(self) -> bool:
        return self.unit != "all"

    @property
    def suffix(self) -> str:
        if self.unit == "all":
            return "all"
        return f"{self.n}" if self.unit == "month" else f"{self.n}d"


@dataclass(frozen=True)
class Feature:
    name: str
    attribute: str
    aggregate: str
    window: Window
    kind: str = CONTINUOUS

    @property
    def applies(self) -> bool:
        """False for a numeric aggregate of a categorical attribute (always-null column)."""
        return not (self.kind == CATEGORICAL and self.aggregate in NUMERIC_AGGREGATES)


@dataclass
class FeatureSpec:
    """The features to build, plus value handling shared by all of them.

    ``tombstones`` maps an attribute to a marker text read as a missing value.
    ``null_replacement`` fills null feature values after aggregation.
    """

    features: list[Feature]
    tombstones: dict[str, str] = field(default_factory=dict)
    null_replacement: str | float | int | None = None

    @property
    def attributes(self) -> list[str]:
        seen: list[str] = []
        for f in self.features:
            if f.attribute not in seen:
                seen.append(f.attribute)
        return seen

    @property
    def windows(self) -> list[Window]:
        seen: list[Window] = []
        for f in self.features:
            if f.window not in seen:
                seen.append(f.window)
        return seen

    @property
    def numeric_attributes(self) -> list[str]:
        """Attributes whose values some feature uses as numbers."""
        return [a for a in self.attributes if any(f.attribute == a and f.kind != CATEGORICAL for f in self.features)]

    @classmethod
    def cross(
        cls,
        attributes: dict[str, str] | list[tuple[str, str]],
        aggregates: list[str],
        windows: list[int | Window],
        *,
        force_categorical: list[str] | None = None,
        tombstones: dict[str, str] | None = None,
        null_replacement=None,
        order: str = "attribute,aggregate,window",
    ) -> "FeatureSpec":
        """Every attribute x aggregate x window, named ``<attribute>_<aggregate>_<window>``.

        ``attributes`` maps a name to a kind or a declared type; type ``string``
        (any case) means categorical, anything else continuous.
        """
        items = list(attributes.items()) if isinstance(attributes, dict) else list(attributes)
        forced = set(force_categorical or [])
        kinds: dict[str, str] = {}
        for name, typ in items:
            if name in kinds:
                continue
            kinds[name] = kind_of_type(typ)
            if name in forced:
                kinds[name] = CATEGORICAL
        aggs = []
        for a in aggregates:
            a = AGGREGATE_ALIASES.get(a, a)
            if a not in ALL_AGGREGATES:
                raise SpecError(f"unknown aggregate {a!r}")
            if a not in aggs:
                aggs.append(a)
        if not aggs:
            raise SpecError("no aggregate requested")
        wins: list[Window] = []
        for w in windows:
            w = w if isinstance(w, Window) else Window(int(w))
            if w not in wins:
                wins.append(w)
        if not wins:
            raise SpecError("no window requested")
        if not kinds:
            raise SpecError("no attribute requested")
        feats = []
        axes = {"attribute": list(kinds), "aggregate": aggs, "window": wins}
        keys = order.split(",")
        for x in axes[keys[0]]:
            for y in axes[keys[1]]:
                for z in axes[keys[2]]:
                    pick = dict(zip(keys, (x, y, z)))
                    att, agg, win = pick["attribute"], pick["aggregate"], pick["window"]
                    feats.append(Feature(f"{att}_{agg}_{win.suffix}", att, agg, win, kinds[att]))
        return cls(feats, dict(tombstones or {}), null_replacement)


def kind_of_type(typ: str) -> str:
    t = (typ or "").strip().lower()
    if t in (CONTINUOUS, CATEGORICAL):
        return t
    return CATEGORICAL if t == "string" else CONTINUOUS


def parse_windows(text: str) -> list[int]:
    """Month counts from ``"1,2,"``: empty entries ignored, each at least 1."""
    out = []
    for part in (text or "").split(","):
        part = part.strip()
        if not part:
            continue
        try:
            n = int(part)
        except ValueError as e:
            raise SpecError(f"window {part!r} is not an integer") from e
        if n < 1:
            raise SpecError(f"window must be at least 1, got {n}")
        out.append(n)
    if not out:
        raise SpecError("no window given")
    return out
