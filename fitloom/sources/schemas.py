"""Input table schemas, declared as DDL strings."""

from pyspark.sql.types import StructType

POWER_MEASURES = (
    "load_actual",
    "load_forecast",
    "price_day_ahead",
    "solar_capacity",
    "solar_generation_actual",
    "wind_capacity",
    "wind_generation_actual",
    "wind_onshore_generation_actual",
    "wind_offshore_generation_actual",
)
ACTUAL_MEASURES = tuple(name for name in POWER_MEASURES if name.endswith("_actual"))

# Each cell nucleus trait has three features: mean, standard error and worst value.
_CELL_TRAITS = (
    "radius",
    "texture",
    "perimeter",
    "area",
    "smoothness",
    "compactness",
    "concavity",
    "concave_points",
    "symmetry",
    "fractal_dimension",
)
BIOPSY_FEATURES = tuple(
    template.format(trait)
    for template in ("mean_{}", "{}_error", "worst_{}")
    for trait in _CELL_TRAITS
)

_LINES_SCHEMA = "file_id bigint, line_no int, line string"
_TABLE_SCHEMAS = {
    "power_readings": (
        "area_id bigint, country string, latitude double, longitude double, utc_timestamp timestamp, "
        f"cet_cest_timestamp string, {', '.join(f'{name} double' for name in POWER_MEASURES)}"
    ),
    "passengers": (
        "passenger_id bigint, survived int, name string, pclass int, sex string, age double, "
        "sibsp int, parch int, fare double, embarked string"
    ),
    "creatures": (
        "creature_id bigint, name string, classification string, type1 string, hp int, attack int, "
        "defense int, sp_attack int, sp_defense int, speed int, height_m double, weight_kg double, "
        "percentage_male double, is_legendary int"
    ),
    "curve_points": "row_id bigint, x_train double, y_train double, x_test double, y_test double",
    "biopsies": f"biopsy_id bigint, {', '.join(f'{name} double' for name in BIOPSY_FEATURES)}, diagnosis int",
    "plane_points": "point_id bigint, dataset string, x1 double, x2 double, label int",
    "admission_lines": _LINES_SCHEMA,
    "housing_lines": _LINES_SCHEMA,
    "images": (
        "image_id bigint, dataset string, split string, label int, height int, width int, channels int, "
        "pixels array<smallint>"
    ),
    "model_scores": "image_id bigint, model string, probabilities array<double>",
    "training_log": (
        "run_id bigint, search_id bigint, params string, epoch int, phase string, step int, "
        "batch_rows int, loss double, correct int, logged_at timestamp"
    ),
    "network_weights": "tensor string, shape array<int>, weights array<double>",
}


def table_schema(name: str) -> StructType:
    """Return the declared schema of an input table."""
    return StructType.fromDDL(_TABLE_SCHEMAS[name])
