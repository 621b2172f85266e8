"""Twenty synthetic raw rows covering every cleaning rule, with hand-calculated expected results."""

from datetime import date

COLUMNS = (
    "show_id",
    "type",
    "director",
    "country",
    "DateAdded",
    "release_year",
    "rating",
    "duration",
    "listed_in",
)
ROWS = [
    ("s1", "Movie", "Ada", "US", "2021-09-25", 2020, "PG", "59 min", "Drama"),
    (
        "s2",
        "Movie",
        "Ada",
        "US, India",
        "September 24, 2021",
        2019,
        "PG",
        "60 min",
        "Drama, Comedy",
    ),
    (
        "s3",
        "Movie",
        "Unknown",
        "India",
        " August 4, 2017",
        2017,
        "R",
        "99 min",
        "Comedy",
    ),
    ("s4", "Movie", None, "Unknown", "44464", 2030, None, "100 min", "Drama,"),
    ("s5", "Movie", "Ada, Bo", ", France", "junk", None, "Unknown", "149 min", None),
    ("s6", "Movie", "", "US, US", "2007-12-31", 1990, "R", "150 min", "Action"),
    ("s7", "TV Show", "Ada", "US", "2008-01-01", 2008, "TV-MA", "1 Season", "Drama"),
    ("s8", "TV Show", "Bo", "India", "2/29/2020", 2018, "TV-MA", "2 Seasons", "Kids"),
    ("s9", "TV Show", "Bo", "", "2021-02-30", 2018, "TV-MA", "3 Seasons", "Kids"),
    (
        "s10",
        "TV Show",
        "Cy",
        "Japan",
        "2020-06-01 10:30:00",
        2015,
        "TV-14",
        "4 Seasons",
        "Anime",
    ),
    (
        "s11",
        "TV Show",
        "Cy",
        "Japan",
        "2020-06-02",
        2015,
        "TV-14",
        " 6 Seasons",
        "Anime, Action",
    ),
    ("s12", "TV Show", "unknown", None, None, 2005, "TV-14", "7 Seasons", "Comedy"),
    (
        "s13",
        "TV Show",
        None,
        "France",
        "2021-01-01",
        2025,
        "TV-MA",
        "0 Seasons",
        "Unknown",
    ),
    ("s14", "Movie", None, "US", "2021-01-02", 2020, "PG", "90.5 min", "Drama"),
    ("s15", "Movie", None, "US", "2021-01-03", 2020, "PG", None, "Drama"),
    ("s16", "Special", None, "US", "2021-01-04", 2021, "PG", "45 min", "Comedy"),
    ("s1", "Movie", "Ada", "US", "2021-09-25", 2020, "PG", "59 min", "Drama"),
    ("s2", "TV Show", "Di", "Peru", "2010-01-01", 2000, "R", "1 Season", "Kids"),
    (None, "Movie", "Di", "Peru", "2017-03-01", 2016, "R", "90min", "Action"),
    ("Unknown", "Movie", "Di", "Peru", "2017-03-02", 2016, "R", "80 min", "Action"),
]
RECORDS = [
    dict(zip(COLUMNS, row, strict=True), title="T", cast="Unknown", description="D")
    for row in ROWS
]

# Maps each show_id left after deduplication to (date added, content age as of 2025, duration category).
EXPECTED_CLEANED = {
    "s1": (date(2021, 9, 25), 5, "Short Film"),
    "s2": (date(2021, 9, 24), 6, "Standard"),
    "s3": (date(2017, 8, 4), 8, "Standard"),
    "s4": (date(2021, 9, 25), 0, "Long Film"),
    "s5": (None, None, "Long Film"),
    "s6": (date(2007, 12, 31), 35, "Epic"),
    "s7": (date(2008, 1, 1), 17, "Mini-Series"),
    "s8": (date(2020, 2, 29), 7, "Short Series"),
    "s9": (None, 7, "Short Series"),
    "s10": (date(2020, 6, 1), 10, "Medium Series"),
    "s11": (date(2020, 6, 2), 10, "Medium Series"),
    "s12": (None, 20, "Long-Running"),
    "s13": (date(2021, 1, 1), 0, "Short Series"),
    "s14": (date(2021, 1, 2), 5, "Unknown"),
    "s15": (date(2021, 1, 3), 5, "Unknown"),
    "s16": (date(2021, 1, 4), 4, "Unknown"),
    None: (date(2017, 3, 1), 9, "Unknown"),
}
