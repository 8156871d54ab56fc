"""Study site selection and assignment of sites to states and counties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.literals import is_in, recode
from footfall.operators.relational import aggregate_by
from footfall.operators.spatial import with_containing_shapes
from footfall.operators.tiled_join import join_tables

# NAICS codes for physicians' offices, family planning centers and specialty hospitals.
INDUSTRIES = (621111, 621410, 622310)

# Names of facilities excluded from the study.
EXCLUDED_FACILITIES = ("Quillon Annex", "Marrowby's Pavilion", "Ostrel Health: West")


def states(counties: DataFrame) -> DataFrame:
    """Return one row per state or territory, with ``state_fips``, the postal ``region_code`` and ``state_name``."""
    return counties.selectExpr(
        "state_code as state_fips", "postal as region_code", "state_name"
    ).distinct()


def roster(
    facilities: DataFrame,
    states: DataFrame,
    naics_codes: Sequence[int] = INDUSTRIES,
    excluded_names: Sequence[str] = EXCLUDED_FACILITIES,
) -> DataFrame:
    """Return one row per eligible site. Duplicates resolve to the lowest codes, and a "Yes" in any row sets the flag."""
    eligible_df = facilities.where(f"""placekey is not null
        and {is_in("naics_code", naics_codes)}
        and startswith(provides_service, 'Provides')
        and (facility_name is null or not {is_in("facility_name", excluded_names)})""")
    return aggregate_by(
        eligible_df.join(F.broadcast(states), "region_code"),
        ["placekey"],
        state_fips="min(state_fips)",
        region_code="min_by(region_code, state_fips)",
        naics_code="min(naics_code)",
        medication_site="max(if(contains(offers_medication, 'Yes'), 1, 0))",
        surgical_site="max(if(contains(offers_surgical, 'Yes'), 1, 0))",
    )


def match_places_to_counties(places: DataFrame, counties: DataFrame) -> DataFrame:
    """Spatially join places to counties. Border places get one row per county; unmatched places get a null county."""
    return _with_counties(places, counties).selectExpr(
        "placekey", "explode_outer(counties) as county_fips"
    )


def place_populations(
    place_counties: DataFrame, areas: DataFrame, how: str
) -> DataFrame:
    """Join places to areas by county. The join is null-safe, so a null county matches every state total row.

    ``found_in`` indicates whether a row comes from ``both`` sides, or only from ``places`` or ``areas``.
    """
    joined_df = join_tables(
        place_counties, areas, ["county_fips"], how, null_safe=True, indicator="side"
    )
    found_in_expr = recode(
        "side", {"left": "places", "right": "areas"}, otherwise="side"
    )
    return joined_df.selectExpr(
        "placekey", "county_fips", "state_fips", "pop", f"{found_in_expr} as found_in"
    )


def located_sites(
    roster: DataFrame, places: DataFrame, counties: DataFrame, population: DataFrame
) -> DataFrame:
    """Add each site's ``county_fips`` and that county's ``pop`` to the roster.

    Only counties in ``population`` are considered. Sites on a border are assigned the lowest FIPS code,
    and sites with no matching county are dropped.
    """
    population = F.broadcast(population.select("county_fips", "pop"))
    eligible_counties = counties.join(
        population, F.expr("geoid = county_fips"), "left_semi"
    )
    located_df = _with_counties(places.join(roster, "placekey"), eligible_counties)
    site_counties = located_df.selectExpr(
        *roster.columns, "explode(slice(counties, 1, 1)) as county_fips"
    )
    return site_counties.join(population, "county_fips")


def _with_counties(places: DataFrame, counties: DataFrame) -> DataFrame:
    return with_containing_shapes(
        places,
        counties,
        x="longitude",
        y="latitude",
        shape_id="geoid",
        output="counties",
    )
