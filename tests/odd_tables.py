"""Small synthetic input tables with key collisions, missing values and malformed records."""

import csv
import html
import io
import json
from datetime import date, datetime, time, timedelta
from itertools import product
from math import inf, nan
from random import Random

from formguide.schemas import (
    LAGS,
    MATCH_HISTORY,
    MEASURES,
    OPPONENT_PRESSING_COLUMNS,
    PRESSING_COLUMNS,
    RATES,
)
from formguide.site import LEAGUES, SEASONS
from tests import samples

# The first name is sampled a third of the time. The two spellings of Étoile differ in Unicode normalization form.
TEAMS = ["Ash"] * 5 + [
    "Birch",
    "birch ",
    "",
    "\u00c9toile",
    "E\u0301toile",
    'Oak, "B"',
    "A & B",
    "Ясень",
    "ﬁr",
    "🌲",
]
DAYS = [
    date(2019, 7, 31) + timedelta(days=offset)
    for offset in (0, 1, 2, 9, 153, 154, 160, 366, 367, 520, 521, 800)
]


class _RandomDataGenerator(Random):
    def maybe(self, value, *alternatives, chance=0.1):
        """Return None or one of ``alternatives`` with probability ``chance``, otherwise ``value``."""
        return self.choice([None, *alternatives]) if self.random() < chance else value

    def with_repeats(self, records):
        records = records + self.choices(records, k=len(records) // 6)
        return self.sample(records, len(records))

    def kickoff(self):
        return datetime.combine(
            self.choice(DAYS), self.choice([time(0), time(15), time(23, 59, 59)])
        )

    def json_number(self, value):
        return self.maybe(
            self.choice([value, str(value)]), "n/a", "", "1e999", True, {"nested": 1}
        )


def _generate_match_history(rng):
    records = []
    for match_id in range(1, 60):
        day = rng.choice(DAYS)
        for side in rng.choice(["ha"] * 8 + ["h", "haa", "haha"]):
            team = rng.choice(TEAMS)
            match_date = rng.maybe(day) or rng.choice(DAYS)
            for _ in range(rng.randint(1, 3)):
                keys = {
                    "match_id": match_id,
                    "match_date": match_date,
                    "team": team,
                    "h_a": rng.maybe(side, "n"),
                }
                player = {
                    "roster_id": rng.maybe(rng.randrange(40)),
                    "player_id": rng.maybe(rng.randrange(60)),
                }
                stats = {
                    name: rng.maybe(rng.randrange(8) / 4, nan) for name in MEASURES
                }
                goals = {
                    name: rng.maybe(rng.choice([0.0, 0.0, 1.0]), nan)
                    for name in ("goals", "own_goals")
                }
                if len(records) % 23 == 0:
                    goals["own_goals"] = inf
                records.append(keys | player | stats | goals)
    return rng.with_repeats(records)


def _generate_table_history(rng):
    return rng.with_repeats(
        [
            {
                "team_id": rng.maybe(rng.randrange(8)),
                "team": rng.maybe(rng.choice(TEAMS[4:6] + TEAMS[7:9] + TEAMS[10:])),
                "league": rng.choice(
                    ["EPL", "EPL", "EPL", "epl", "Cup / Plate", "2019"]
                ),
                "season": rng.choice(["2019", "2020"]),
                "kickoff": rng.maybe(rng.kickoff()),
                **{
                    name: rng.maybe(rng.randrange(2))
                    for name in (*RATES.values(), "scored", "missed")
                },
                **{
                    name: rng.maybe(rng.randrange(12) / 4, nan, -1.0)
                    for name in ("xg", "xga")
                },
                **{name: rng.maybe(rng.randrange(4)) for name in PRESSING_COLUMNS},
            }
            for _ in range(130)
        ]
    )


def _generate_player_history(rng):
    return rng.with_repeats(
        [
            {
                "player_id": rng.maybe(rng.randrange(60)),
                "player": rng.maybe(rng.choice(TEAMS)),
                "league": rng.choice(["EPL", "RFPL"]),
                "season": rng.choice(["2018", "2019"]),
                **{
                    name: rng.maybe(rng.randrange(3))
                    for name in ("games", "minutes_played", "goals")
                },
                "xg": rng.maybe(rng.random(), nan),
            }
            for _ in range(120)
        ]
    )


def _generate_match_pages(rng):
    def make_roster(h_a):
        numeric_fields = ("id", "player_id", "time", "goals", "own_goals", "xG", "xA")
        return {
            str(key): {
                "h_a": rng.maybe(h_a),
                "player": rng.maybe(rng.choice(TEAMS), " two\nlines ", "a\\x41"),
            }
            | {
                name: rng.json_number(rng.randrange(3))
                for name in rng.sample(numeric_fields, 6)
            }
            for key in range(rng.choice([0, 1, 2, 2]))
        }

    for _ in range(120):
        payload = {"h": make_roster("h"), "a": make_roster("a")}
        malformed = [
            json.dumps(payload)[:-2],
            json.dumps(payload) + "]",
            [],
            {"h": {}},
            {"h": {"1": None}, "a": {}},
        ]
        page = samples.match_page(
            f"{rng.choice(['', '', '0'])}{rng.randrange(50, 95)}{rng.choice(['', '', '?tab=2', '/report'])}",
            rng.choice([payload] * 25 + malformed),
            rng.randrange(3),
            *(html.escape(rng.choice(TEAMS)) for _ in "ha"),
            rng.choice(
                [f"{day:%B %d %Y}" for day in DAYS]
                + ["February 30 2020", "JULY 31 2019"]
            ),
        )
        yield page | {"html": rng.maybe(page["html"], "", page["html"][:-4])}


def _generate_league_pages(rng):
    def make_match():
        stats = {
            name: rng.json_number(rng.randrange(2)) for name in (*RATES.values(), "xG")
        }
        pressing = {
            name: rng.maybe({"att": rng.json_number(3), "def": 1}, 7)
            for name in ("ppda", "ppda_allowed")
        }
        return {"date": rng.maybe(str(rng.kickoff()), "soon"), **stats, **pressing}

    def make_page(path, num_clubs, week):
        clubs = [
            {
                "id": rng.json_number(key),
                "title": rng.choice(TEAMS),
                "history": [make_match() for _ in range(key)],
            }
            for key in range(num_clubs)
        ]
        players = [
            {
                "id": rng.json_number(5),
                "player_name": rng.choice(TEAMS),
                "xG": rng.json_number(0.5),
            }
        ]
        return samples.league_page(path, clubs, players, week)

    for league, season in product([*LEAGUES, "epl"], [*SEASONS, "2013"]):
        yield make_page(
            f"{league}/{season}", 6 if league == "EPL" else rng.randrange(3), 1
        )
    yield from (
        make_page("EPL/2019?page=2", 4, 2),
        make_page("EPL/2019?page=2", 4, 2),
        make_page("EPL/2020", 3, 0),
    )
    yield from (
        samples.page("league/RFPL/2015", None),
        samples.page("league/Cup/2015", "busy", 2),
    )


def _generate_raw_pages(rng):
    sitemaps = [
        samples.sitemap(*range(40, 80)),
        samples.sitemap(
            *range(45, 72), "060", "61?from=feed", "62x", "9" * 19, "99\n ", week=2
        ),
        samples.sitemap(*range(70, 90), week=1, path="sitemap.xml?page=2"),
        samples.page("sitemap.xml?page=3", None),
    ]
    return rng.with_repeats(
        [
            *_generate_match_pages(rng),
            *_generate_league_pages(rng),
            *sitemaps,
            samples.page("", "🌲"),
        ]
    )


def _generate_match_csv(rng, rosters):
    lines = [",".join(MATCH_HISTORY.names), "", " ", '1,2020-01-01,"open', "," * 16]
    for record in rng.sample(rosters, 90):
        fields = [
            "NaN" if record.get(name) is nan else record.get(name)
            for name in MATCH_HISTORY.names
        ]
        if rng.random() < 0.6:
            edge_cases = [
                "",
                "abc",
                "NaN",
                "1,5",
                " 1",
                "1.",
                "+2",
                "1e2",
                "1e999",
                "9" * 19,
                "2021-02-30",
                "Infinity",
            ]
            fields[rng.randrange(len(fields))] = rng.choice(edge_cases)
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, lineterminator="", quoting=quoting).writerow(
            rng.maybe(fields, fields * 2) or fields[1:]
        )
        lines.append(buffer.getvalue())
    files = ["header.csv", "blank.csv", *rng.choices(["a.csv", "b.csv"], k=len(lines))]
    return [
        {"line_id": i, "file_name": files[i], "line_text": line}
        for i, line in enumerate(lines)
    ]


def _generate_training_rows(rng):
    records = []
    for match_id, side in product(range(70), "ha"):
        day = DAYS[match_id % len(DAYS)]
        records.append(
            {
                "match_id": match_id,
                "match_date": day,
                "short_date": day,
                "match_rank": rng.randint(1, 9),
            }
            | {
                name: rng.maybe("Ash", "", " ", chance=0.04)
                for name in ("team", "opponent")
            }
            | {
                name: rng.maybe(rng.random(), nan, inf, -inf, chance=0.01)
                for name in LAGS
            }
            | {
                name: rng.maybe(rng.randrange(50), chance=0.01)
                for name in (*PRESSING_COLUMNS, *OPPONENT_PRESSING_COLUMNS)
            }
            | {
                "win_rate": rng.randrange(6) / 5,
                "draw_rate": 0.2,
                "loss_rate": float(rng.random() < 0.1),
            }
            | {"h_a": rng.maybe(side, "n", "H", "", chance=0.05)}
            | {"goals": rng.choice([0.0, 1.0, 2.0] * 15 + [7.0, nan])}
        )
    return [
        {"row_id": 3 * i - 20, **record}
        for i, record in enumerate(rng.with_repeats(records))
    ]


def _generate_upcoming_fixtures(rng):
    return rng.with_repeats(
        [
            {
                "match_id": rng.randrange(15),
                "league": rng.choice(LEAGUES),
                "kickoff": rng.maybe(rng.kickoff()),
            }
            | {
                side: rng.maybe(rng.choice(TEAMS), "Sapling")
                for side in ("home_team", "away_team")
            }
            for _ in range(30)
        ]
    )


def generate_edge_case_records(seed=0):
    """Generate records for every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    rosters = _generate_match_history(rng)
    return {
        "raw_pages": _generate_raw_pages(rng),
        "match_history": rosters,
        "table_history": _generate_table_history(rng),
        "player_history": _generate_player_history(rng),
        "match_csv": _generate_match_csv(rng, rosters),
        "training_rows": _generate_training_rows(rng),
        "upcoming_fixtures": _generate_upcoming_fixtures(rng),
    }


def write_tables(output_dir, records_by_table, files=3):
    """Write each table's records round-robin across ``files`` Parquet files and return the output directory."""
    for table, part in product(records_by_table, range(files)):
        samples.write_file(
            output_dir, table, records_by_table[table][part::files], f"part-{part}"
        )
    return str(output_dir)
