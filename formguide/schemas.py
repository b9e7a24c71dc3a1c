"""Table schemas and column groups shared across jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for base in base_schemas for field in base.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Metrics recorded per roster entry. xg and xa are expected goals and expected assists.
MEASURES = (
    "goals",
    "shots",
    "xg",
    "key_passes",
    "assists",
    "xa",
    "xg_chain",
    "xg_buildup",
)

# Maps each form rate to the league history result flag that it averages.
RATES = {"win_rate": "wins", "draw_rate": "draws", "loss_rate": "loses"}

# Pressing metrics: passes allowed (att) and defensive actions (def), for and against a team.
PRESSING_COLUMNS = ("ppda_att", "ppda_def", "ppda_allowed_def", "ppda_allowed_att")
OPPONENT_PRESSING_COLUMNS = tuple(f"{name}_opp" for name in PRESSING_COLUMNS)
LEAGUE_METRICS = (*RATES.values(), *PRESSING_COLUMNS)

# Maps each lag feature to its source measure and its offset in matches.
LAGS = {
    f"{measure}_lag_{offset}": (measure, offset)
    for measure in ("xg", "goals")
    for offset in (1, 2, 3)
}

FORM_FEATURES = (*LAGS, *RATES, *PRESSING_COLUMNS)
FEATURES = ("h_a", *FORM_FEATURES, *OPPONENT_PRESSING_COLUMNS)
LABEL = "goals"

RAW_PAGES = schema(url=STRING, html=STRING, fetched_at=TIMESTAMP)

MATCH_HISTORY = schema(
    match_id=BIGINT,
    match_date=DATE,
    team=STRING,
    h_a=STRING,
    roster_id=BIGINT,
    player_id=BIGINT,
    player=STRING,
    minutes_played=INT,
    own_goals=DOUBLE,
    **dict.fromkeys(MEASURES, DOUBLE),
)

TABLE_HISTORY = schema(
    team_id=BIGINT,
    team=STRING,
    league=STRING,
    season=STRING,
    kickoff=TIMESTAMP,
    h_a=STRING,
    wins=INT,
    draws=INT,
    loses=INT,
    scored=INT,
    missed=INT,
    xg=DOUBLE,
    xga=DOUBLE,
    ppda_att=BIGINT,
    ppda_def=BIGINT,
    ppda_allowed_att=BIGINT,
    ppda_allowed_def=BIGINT,
)

PLAYER_HISTORY = schema(
    player_id=BIGINT,
    player=STRING,
    team=STRING,
    league=STRING,
    season=STRING,
    games=INT,
    minutes_played=INT,
    goals=INT,
    assists=INT,
    shots=INT,
    xg=DOUBLE,
    xa=DOUBLE,
)

# The last column of each stored history table. It holds payload fields that have no dedicated column.
EXTRA_FIELDS = schema(extra=MapType(STRING, STRING))

REJECTED_PAGES = schema(RAW_PAGES, reason=STRING)

MATCH_CSV = schema(line_id=BIGINT, file_name=STRING, line_text=STRING)

TRAINING_DATA = schema(
    match_id=BIGINT,
    match_date=DATE,
    team=STRING,
    opponent=STRING,
    match_rank=INT,
    short_date=DATE,
    h_a=STRING,
    **dict.fromkeys((*LAGS, *RATES), DOUBLE),
    **dict.fromkeys((*PRESSING_COLUMNS, *OPPONENT_PRESSING_COLUMNS), BIGINT),
    goals=DOUBLE,
)

TRAINING_ROWS = schema(schema(row_id=BIGINT), TRAINING_DATA)

UPCOMING_FIXTURES = schema(
    match_id=BIGINT,
    league=STRING,
    kickoff=TIMESTAMP,
    home_team=STRING,
    away_team=STRING,
)

INPUT_TABLES = {
    "raw_pages": RAW_PAGES,
    "match_history": MATCH_HISTORY,
    "table_history": TABLE_HISTORY,
    "player_history": PLAYER_HISTORY,
    "match_csv": MATCH_CSV,
    "training_rows": TRAINING_ROWS,
    "upcoming_fixtures": UPCOMING_FIXTURES,
}
HISTORY_TABLES = ("table_history", "player_history", "match_history")
