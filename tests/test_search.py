"""Text search and estimated positions on small made-up rows."""

import math

from sightline.operators.search import best_matches
from sightline.plans.unmapped import place_unmapped_reports


def test_best_matches_by_hand(spark):
    texts = {1: "Árbol río", 2: "RÍO río río_piedra", 3: None, 4: "", 5: "RÍO río río_piedra", 6: "piedra 42 árbol árbol", 7: "other"}
    frame = spark.createDataFrame(list(texts.items()), "id long, text string")
    got = best_matches(frame, ["río ÁRBOL río", "42", "42", "absent", "!"], 3).collect()
    words = {i: (t or "").lower().replace("_", " ").split() for i, t in texts.items()}
    mean = sum(map(len, words.values())) / len(words)

    def score(query, i):
        total = 0.0
        for word in set(query):
            n, f = sum(word in w for w in words.values()), words[i].count(word)
            total += math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len(words[i]) / mean))
        return total

    for name, query in [("río ÁRBOL río", ["río", "árbol"]), ("42", ["42"])]:
        best = sorted((-score(query, i), i) for i in words if score(query, i) > 0)[:3]
        found = sorted((r.place, r.id, round(r.score, 9)) for r in got if r.query == name)
        assert found == [(place, i, round(-s, 9)) for place, (s, i) in enumerate(best, 1)]
    assert {r["query"] for r in got} == {"río ÁRBOL río", "42"}
    assert best_matches(frame.limit(0), ["río"], 3).count() == 0
    assert best_matches(frame, [], 3).count() == 0


def test_positions_across_the_date_line(spark):
    schema = "report_number long, state string, county string, pulled_datetime timestamp_ntz"
    reports = [
        (1, "Fiji", "Lau", None), (2, " FIJI ", "lau", None), (3, "fiji", "LAU ", None), (4, "Fiji", None, None),
        (5, "Elsewhere", "Lau", None), (6, None, None, None), (None, "Fiji", "Lau", None),
    ]
    texts = ["year", "season", "month", "date", "location_details", "nearest_town", "nearest_road", "observed", "also_noticed",
             "other_witnesses", "other_stories", "time_and_conditions", "environment", "report_class", "a_and_g_references"]
    stored = spark.createDataFrame(reports, schema).selectExpr("*", *[f"cast(null as string) {c}" for c in texts])
    located = [(1, 0.0, 179.0), (1, 0.0, 179.0), (2, 0.0, -179.0), (99, 50.0, 50.0)]
    geocoded = spark.createDataFrame(located, "number long, latitude double, longitude double")
    got = {r.report_number: r for r in place_unmapped_reports(stored, geocoded).collect()}
    assert {n: (r.basis, r.positions) for n, r in got.items()} == {
        3: ("county", 2), 4: ("state", 2), 5: ("none", 0), 6: ("none", 0)}
    assert abs(got[3].latitude) < 1e-9 and abs(abs(got[3].longitude) - 180) < 1e-9
    assert got[3].mean_km == round(math.radians(1) * 6371, 3)
    assert got[5].latitude is None and got[5].mean_km is None
    assert place_unmapped_reports(stored, geocoded.limit(0)).where("basis = 'none'").count() == 6
