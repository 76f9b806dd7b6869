"""The semantic model: attributes, measures, synonyms and business rules.

Each attribute declares its dimension, which is enough to join it to the fact table. Business rules:

* only in-state registrations are counted, unless all states are requested;
* years refer to model years, never to ingestion time;
* range averages use researched vehicles only, because the others have a placeholder 0;
* makes are matched in upper case, and EV types by substring;
* list price queries are rejected, as the price is missing for nearly all vehicles.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltmart.functions.fields import clean_make
from voltmart.functions.rules import HOME_STATE
from voltmart.gold.dimensions import LOCATION, UTILITY, VEHICLE, Dimension


class RefusedError(ValueError):
    """Raised when a term is unknown or forbidden in the semantic model."""


@dataclass(frozen=True)
class Attribute:
    """A column to group or filter by. If ``dimension`` is None, it belongs to the fact table."""

    name: str
    dimension: Dimension | None
    synonyms: tuple[str, ...] = ()
    in_requests: bool = True
    clean_filter: Callable[[Column], Column] = lambda value: value
    matches_part: bool = False

    def passes(self, value: Column) -> Column:
        """Return the filter predicate for ``value``, which must already be normalised by ``clean_filter``."""
        return (
            F.col(self.name).contains(value)
            if self.matches_part
            else F.col(self.name) == value
        )


@dataclass(frozen=True)
class Measure:
    """The sum of the ``counts`` column, or the mean of an attribute weighted by that column.

    If ``only_if`` is set, only rows where that attribute is true are included.
    """

    name: str
    counts: str
    mean_of: str | None = None
    only_if: str | None = None
    in_requests: bool = True

    @property
    def attributes(self) -> list[str]:
        return [name for name in (self.mean_of, self.only_if) if name]

    def parts(self) -> dict[str, Column]:
        """Return the measure's additive per-row components, which can be summed in any number of stages."""
        weight = (
            F.when(F.col(self.only_if), F.col(self.counts))
            if self.only_if
            else F.col(self.counts)
        )
        components = {f"{self.name}_weight": weight}
        if self.mean_of:
            value = F.col(self.mean_of).cast("double")
            components |= {
                f"{self.name}_sum": value * weight,
                f"{self.name}_known": F.when(value.isNotNull(), weight),
            }
        return components

    def has_rows(self) -> Column:
        """Return whether any row contributed to the summed :meth:`parts`."""
        return F.col(f"{self.name}_weight").isNotNull()

    def value(self) -> Column:
        """Compute the measure from the summed :meth:`parts`."""
        if self.mean_of:
            return F.try_divide(f"{self.name}_sum", f"{self.name}_known")
        return F.coalesce(f"{self.name}_weight", F.lit(0))


@dataclass(frozen=True)
class SemanticModel:
    """The queryable attributes and measures, and the rules that govern them.

    ``home_filter`` is an (attribute, value) pair that applies unless all states are requested.
    ``forbidden_*`` map terms to their rejection reasons. Saved requests can use only ``in_requests``
    terms, and ``request_filters`` maps their filter columns to attributes.
    """

    attributes: tuple[Attribute, ...]
    measures: tuple[Measure, ...]
    default_measure: str
    home_filter: tuple[str, str]
    request_filters: Mapping[str, str]
    forbidden_groups: Mapping[str, str]
    forbidden_measures: Mapping[str, str]

    def attribute(self, term: str) -> Attribute:
        attributes_by_term = {
            alias: attr
            for attr in self.attributes
            for alias in (attr.name, *attr.synonyms)
        }
        return _resolve_term(term, attributes_by_term, self.forbidden_groups)

    def measure(self, term: str) -> Measure:
        return _resolve_term(
            term,
            {measure.name: measure for measure in self.measures},
            self.forbidden_measures,
        )

    @property
    def home_attribute(self) -> str:
        return self.home_filter[0]

    def is_at_home(self) -> Column:
        name, value = self.home_filter
        return self.attribute(name).passes(F.lit(value))

    def filtered_attributes(self) -> dict[str, Attribute]:
        return {
            column: self.attribute(name)
            for column, name in self.request_filters.items()
        }

    def request_groups(self) -> dict[str, str]:
        """Map each term that a request may group by to its attribute name."""
        allowed = [attr for attr in self.attributes if attr.in_requests]
        return {
            alias: attr.name
            for attr in allowed
            for alias in (attr.name, *attr.synonyms)
        }

    def request_measures(self) -> list[str]:
        return [measure.name for measure in self.measures if measure.in_requests]


def _resolve_term(term: str, known_terms: Mapping, forbidden_terms: Mapping[str, str]):
    normalised = term.strip(" ").lower()
    if normalised not in known_terms:
        raise RefusedError(forbidden_terms.get(normalised, f"unknown term: {term!r}"))
    return known_terms[normalised]


# The business vocabulary: each column with the synonyms that analysts use for it.
MODEL = SemanticModel(
    attributes=(
        Attribute("county", LOCATION, ("region", "area")),
        Attribute("city", LOCATION, ("town",)),
        Attribute("state", LOCATION),
        Attribute("postal_code", LOCATION, ("zip", "zip_code")),
        Attribute("legislative_district", LOCATION, in_requests=False),
        Attribute("census_tract", LOCATION, in_requests=False),
        Attribute(
            "is_wa_registration", LOCATION, ("is_washington",), in_requests=False
        ),
        Attribute(
            "make",
            VEHICLE,
            ("manufacturer", "brand", "oem", "automaker"),
            clean_filter=clean_make,
        ),
        Attribute("model", VEHICLE, ("vehicle_model", "car_model")),
        Attribute("model_year", VEHICLE, ("year", "vehicle_year")),
        Attribute(
            "ev_type",
            VEHICLE,
            ("electric_vehicle_type", "powertrain"),
            matches_part=True,
        ),
        Attribute(
            "cafv_eligibility", VEHICLE, ("eligibility", "incentive_eligibility")
        ),
        Attribute(
            "electric_range", VEHICLE, ("range", "battery_range"), in_requests=False
        ),
        Attribute(
            "range_is_researched", VEHICLE, ("has_range_data",), in_requests=False
        ),
        Attribute("electric_utility", UTILITY, ("utility",), in_requests=False),
        Attribute("dol_vehicle_id", None, in_requests=False),
        Attribute("vin_prefix", None, in_requests=False),
    ),
    measures=(
        Measure("registrations", counts="id_count"),
        Measure("vehicles", counts="row_count", in_requests=False),
        Measure(
            "researched_vehicles",
            counts="row_count",
            only_if="range_is_researched",
            in_requests=False,
        ),
        Measure(
            "avg_range",
            counts="row_count",
            mean_of="electric_range",
            only_if="range_is_researched",
        ),
    ),
    default_measure="registrations",
    home_filter=("state", HOME_STATE),
    request_filters={
        "make_filter": "make",
        "type_filter": "ev_type",
        "county_filter": "county",
    },
    forbidden_groups={
        "ingested_at": "the load time says nothing about when a vehicle was registered"
    },
    forbidden_measures={
        "avg_msrp": "the list price is missing for nearly all vehicles"
    },
)
