"""Builders for test pages and table rows. All clubs, players, statistics and malformed data are synthetic."""

import json
import re
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from formguide.schemas import BIGINT, DOUBLE, FEATURES, INPUT_TABLES, LABEL, schema
from formguide.site import BASE_URL

FIRST_CRAWL = datetime(2021, 10, 4, 3)


def make_dataframe(spark, table, records):
    """Build a DataFrame from dicts using an input table's schema. Missing fields are null."""
    table_schema = INPUT_TABLES[table]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(table_schema)), table_schema
    )


def write_file(output_dir, table, records, name="part"):
    """Write dicts as a Parquet part file of an input table under ``output_dir``."""
    path = Path(output_dir, f"{table}.parquet", f"{name}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(INPUT_TABLES[table])), path
    )
    return path


def script(variable_name, payload):
    """Build a script tag embedding ``payload``, a JSON string or JSON-serializable object."""
    text = (
        payload if isinstance(payload, str) else json.dumps(payload, ensure_ascii=False)
    )
    escaped = re.sub(
        r"""["'\\{}\[\]:<> ]""", lambda match: rf"\x{ord(match[0]):02X}", text
    )
    return f"<script>var {variable_name} = JSON.parse('{escaped}');</script>"


def page(path, html, week=0):
    return {
        "url": f"{BASE_URL}/{path}",
        "html": html,
        "fetched_at": FIRST_CRAWL + timedelta(weeks=week),
    }


def rosters(home_goals=1, away_goals=0, **fields):
    """Build a roster payload with one player per team."""
    return {
        "h": {
            "1": {
                "id": "1",
                "player": "Ana",
                "h_a": "h",
                "goals": home_goals,
                "xG": "0.5",
                **fields,
            }
        },
        "a": {
            "2": {
                "id": "2",
                "player": "Bo",
                "h_a": "a",
                "goals": away_goals,
                "xG": "0.25",
                **fields,
            }
        },
    }


def match_page(
    match_id, payload=None, week=0, home="Ash", away="Birch", played="August 08 2021"
):
    labels = (
        f'<label for="team-home">{home}</label><label for="team-away">{away}</label>'
    )
    rosters_script = script("rostersData", rosters() if payload is None else payload)
    return page(
        f"match/{match_id}",
        f"<title>Match ({played})</title>{labels}{rosters_script}",
        week,
    )


def club(team_id, title, *days, **fields):
    """Build a team entry for a league page, with a win on each of the given days in August 2021."""
    pressing = {
        "ppda": {"att": 100 + team_id, "def": 10},
        "ppda_allowed": {"att": 200, "def": 20},
    }
    history = [
        {"date": f"2021-08-{day:02d} 15:00:00", "wins": 1, **pressing, **fields}
        for day in days
    ]
    return {"id": str(team_id), "title": title, "history": history}


def league_page(path, clubs, players=(), week=0):
    teams_script = script(
        "teamsData", {str(key): team for key, team in enumerate(clubs)}
    )
    return page(
        f"league/{path}", teams_script + script("playersData", list(players)), week
    )


def sitemap(*match_ids, week=0, path="sitemap.xml"):
    entries = (
        f"<url><loc>{BASE_URL}/match/{match_id}</loc><lastmod>2021-10-01</lastmod></url>"
        for match_id in match_ids
    )
    return page(path, f"<urlset>{''.join(entries)}</urlset>", week)


def entry(match_id, team, h_a, day=1, **columns):
    """Build a roster row for a match in August 2021."""
    return {
        "match_id": match_id,
        "match_date": date(2021, 8, day),
        "team": team,
        "h_a": h_a,
        **columns,
    }


def make_model_dataframe(spark, features, labels):
    """Build a model input DataFrame from an 18-column feature matrix and labels, with row IDs starting at 0."""
    columns = {
        "row_id": np.arange(len(labels)),
        **dict(zip(FEATURES, features.T)),
        LABEL: np.asarray(labels, float),
    }
    return spark.createDataFrame(
        pa.table(columns),
        schema(row_id=BIGINT, **dict.fromkeys((*FEATURES, LABEL), DOUBLE)),
    )


def make_rule_labelled_rows(spark, num_rows, seed):
    """Build model rows labelled 0, 2.5 or 5 by the signs of two features. The last ten duplicate the first ten."""
    features = np.random.default_rng(seed).normal(size=(num_rows, len(FEATURES)))
    features[:, 0] = 1.0
    features[-10:] = features[:10]
    return make_model_dataframe(
        spark, features, 2.5 * (features[:, 1] > 0) + 2.5 * (features[:, 4] > 0)
    )
