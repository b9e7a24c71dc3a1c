"""Crawl targets: the statistics site and the competitions that the history covers."""

BASE_URL = "https://scores.example"

# Leagues and seasons included in a full refresh, spelled as in the site's URLs.
LEAGUES = ("EPL", "La_liga", "Bundesliga", "Serie_A", "Ligue_1", "RFPL")
SEASONS = ("2014", "2015", "2016", "2017", "2018", "2019", "2020", "2021")
DEFAULT_LEAGUE = "EPL"

# Names of the JavaScript variables that hold each page's embedded JSON payloads.
TEAMS_MARKER = "teamsData"
PLAYERS_MARKER = "playersData"
ROSTERS_MARKER = "rostersData"
