"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each query's SQL lives in a ``.sql`` file beside the code that computes it and may read
the raw tables (``listing_rows``...) or the shared steps ``listing_columns``,
``clean_listings`` and ``labelled_listings``. ``reference_queries`` expands those steps
into common table expressions so that every statement runs on the raw tables alone.
Tests compare each job with its statement.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent

# Shared steps, in dependency order.
STEPS = {
    "listing_columns": "operators/listing_columns.sql",
    "repair_steps": "operators/repair_steps.sql",
    "clean_listings": "operators/clean_listings.sql",
    "labelled_listings": "plans/labelled_listings.sql",
    "union_listing_sources": "sources/union_listing_sources.sql",
    "split_rows": "operators/stratified_split.sql",
}

# Statements per query: a file, or a one-line select over a shared step.
QUERY_FILES = {
    "clean_listings": "plans/clean_listings_rows.sql",
    "cleaning_funnel": "operators/cleaning_funnel.sql",
    "repair_counts": "operators/repair_counts.sql",
    "column_profile": "operators/column_profile.sql",
    "class_distribution": "operators/class_distribution.sql",
    "neighborhood_band_mix": "operators/neighborhood_band_mix.sql",
    "neighborhood_price_per_m2": "operators/neighborhood_price_per_m2.sql",
    "price_band_summary": "plans/price_band_summary.sql",
    "union_listing_sources": "sources/union_listing_sources.sql",
    "stratified_split": "operators/stratified_split.sql",
    "stratified_folds": "operators/stratified_folds.sql",
    "numeric_drift": "operators/numeric_drift.sql",
    "categorical_drift": "operators/categorical_drift.sql",
    "standardize": "operators/standardize.sql",
    "latest_listing_snapshot": "operators/latest_listing_snapshot.sql",
    "recapture_price_changes": "operators/recapture_price_changes.sql",
    "monthly_band_thresholds": "plans/monthly_band_thresholds.sql",
}
CANONICAL = "price, surface_covered, surface_total, floor, rooms, expenses, neighborhood, property_type"
COERCE_NUMERIC_SQL = f"SELECT row_id, {CANONICAL} FROM listing_columns"
FILTER_VALID_PRICE_SQL = f"SELECT row_id, {CANONICAL} FROM listing_columns WHERE price IS NOT NULL AND price > 0"
SELECT_REQUIRED_SQL = (
    "SELECT row_id, price_aprox_usd AS price, surface_covered_in_m2 AS surface_covered, "
    "surface_total_in_m2 AS surface_total, floor, rooms, expenses, barrio AS neighborhood, property_type "
    "FROM listing_rows"
)
FILL_DEFAULTS_SQL = (
    "SELECT row_id, price, raw_covered AS surface_covered, raw_total AS surface_total, floor, "
    "filled_rooms AS rooms, expenses, neighborhood, property_type FROM repair_steps"
)
CLIP_ROOMS_SQL = (
    "SELECT row_id, price, raw_covered AS surface_covered, raw_total AS surface_total, floor, rooms, expenses, "
    "neighborhood, property_type FROM repair_steps"
)
CROSS_FILL_SURFACES_SQL = (
    "SELECT row_id, price, crossed_covered AS surface_covered, crossed_total AS surface_total, floor, rooms, "
    "expenses, neighborhood, property_type FROM repair_steps"
)
ESTIMATE_SURFACES_SQL = (
    "SELECT row_id, price, estimated_covered AS surface_covered, estimated_total AS surface_total, floor, rooms, "
    "expenses, neighborhood, property_type FROM repair_steps"
)
RECONCILE_SURFACES_SQL = (
    "SELECT row_id, price, estimated_covered AS surface_covered, "
    "greatest(estimated_total, estimated_covered) AS surface_total, floor, rooms, expenses, neighborhood, "
    "property_type FROM repair_steps"
)
FILTER_VALID_SURFACE_SQL = (
    f"SELECT * FROM ({RECONCILE_SURFACES_SQL}) AS reconciled WHERE surface_covered > 0 AND surface_total > 0"
)
TRIM_PRICE_OUTLIERS_SQL = (
    f"SELECT row_id, {CANONICAL}, (SELECT quantile_cont(price, 0.99) FROM (" + FILTER_VALID_SURFACE_SQL
    + ") AS s) AS price_cutoff FROM clean_listings"
)
PRICE_PER_M2_SQL = "SELECT row_id, price_per_m2 FROM labelled_listings"
ROOM_DENSITY_SQL = "SELECT row_id, CASE WHEN surface_total > 0 THEN rooms / surface_total ELSE 0.0 END AS room_density " \
    "FROM clean_listings"
EXPENSES_RATIO_SQL = "SELECT row_id, CASE WHEN price > 0 THEN expenses / price ELSE 0.0 END AS expenses_ratio " \
    "FROM clean_listings"
SANITIZE_RATIOS_SQL = (
    "SELECT source, listing_id, captured_at, "
    "coalesce(CASE WHEN isfinite(r1) THEN r1 END, 0.0) AS price_per_m2, "
    "coalesce(CASE WHEN isfinite(r2) THEN r2 END, 0.0) AS room_density, "
    "coalesce(CASE WHEN isfinite(r3) THEN r3 END, 0.0) AS expenses_ratio FROM ("
    "SELECT source, listing_id, captured_at, "
    "CASE WHEN surface_covered > 0 THEN price / surface_covered "
    "WHEN surface_total <> 0 THEN price / surface_total END AS r1, "
    "CASE WHEN surface_total > 0 THEN rooms / surface_total ELSE 0.0 END AS r2, "
    "CASE WHEN price > 0 THEN expenses / price ELSE 0.0 END AS r3 FROM union_listing_sources) AS ratios"
)
ASSIGN_PRICE_BAND_SQL = "SELECT row_id, price_per_m2, label FROM labelled_listings"
BAND_THRESHOLDS_SQL = "SELECT any_value(p33) AS p33, any_value(p66) AS p66 FROM labelled_listings"
INLINE_QUERIES = {
    "select_required": SELECT_REQUIRED_SQL,
    "fill_defaults": FILL_DEFAULTS_SQL,
    "clip_rooms": CLIP_ROOMS_SQL,
    "cross_fill_surfaces": CROSS_FILL_SURFACES_SQL,
    "estimate_surfaces": ESTIMATE_SURFACES_SQL,
    "reconcile_surfaces": RECONCILE_SURFACES_SQL,
    "filter_valid_surface": FILTER_VALID_SURFACE_SQL,
    "trim_price_outliers": TRIM_PRICE_OUTLIERS_SQL,
    "room_density": ROOM_DENSITY_SQL,
    "expenses_ratio": EXPENSES_RATIO_SQL,
    "sanitize_ratios": SANITIZE_RATIOS_SQL,
    "coerce_numeric": COERCE_NUMERIC_SQL,
    "filter_valid_price": FILTER_VALID_PRICE_SQL,
    "price_per_m2": PRICE_PER_M2_SQL,
    "assign_price_band": ASSIGN_PRICE_BAND_SQL,
    "band_thresholds": BAND_THRESHOLDS_SQL,
}


def read_sql(relative: str) -> str:
    """The text of one ``.sql`` file of the library, without comment lines."""
    lines = (_HERE / relative).read_text(encoding="utf-8").splitlines()
    return "\n".join(line for line in lines if not line.lstrip().startswith("--")).strip()


def expand(statement: str) -> str:
    """A statement with the shared steps it (transitively) uses as leading CTEs."""
    ctes = [f"{name} AS (\n{read_sql(path)}\n)" for name, path in STEPS.items()]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement}\n) AS result"


def reference_queries() -> dict[str, str]:
    """Query name -> complete DuckDB statement over the raw tables."""
    out = {name: expand(read_sql(path)) for name, path in QUERY_FILES.items()}
    out.update({name: expand(sql) for name, sql in INLINE_QUERIES.items()})
    return out
