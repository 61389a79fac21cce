"""Brute-force reference implementations of the iterative and approximate analyses."""

import unicodedata
from collections import Counter, defaultdict
from itertools import combinations
from statistics import fmean


def group_by(rows, key_fn) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return groups


def pagerank_strengths(matchups: list[tuple], iterations: int = 20) -> list[tuple]:
    """Compute each athlete's PageRank per event from head-to-head rows."""
    result = []
    for event, rows in group_by(matchups, lambda row: row[:3]).items():
        edges = [(row[3:5], row[5:7], row[7]) for row in rows]
        wins, losses = Counter(), Counter()
        for winner, loser, weight in edges:
            wins[winner] += weight
            losses[loser] += weight
        athletes = set(wins) | set(losses)
        ranks = dict.fromkeys(athletes, 1 / len(athletes))
        for _ in range(iterations):
            dangling_mass = sum(
                ranks[athlete] for athlete in athletes if not losses[athlete]
            )
            contributions = dict.fromkeys(athletes, dangling_mass / len(athletes))
            for winner, loser, weight in edges:
                contributions[winner] += ranks[loser] * weight / losses[loser]
            ranks = {
                a: 0.15 / len(athletes) + 0.85 * contributions[a] for a in athletes
            }
        result += [(*event, *a, wins[a], losses[a], ranks[a]) for a in athletes]
    return result


def venue_pars(results: list[tuple]) -> list[tuple]:
    """Estimate venue par scores from (series, venue, score) rows by alternating least squares."""
    by_series, by_venue = (
        group_by(results, lambda row, idx=idx: row[idx]) for idx in (0, 1)
    )
    venue_effects = dict.fromkeys(by_venue, 0.0)
    for _ in range(10):
        series_means = {
            series: fmean(score - venue_effects[v] for _, v, score in rows)
            for series, rows in by_series.items()
        }
        venue_effects = {
            venue: sum(score - series_means[s] for s, _, score in rows)
            / (len(rows) + 10)
            for venue, rows in by_venue.items()
        }
    global_mean = fmean(row[2] for row in results)
    return [
        (
            venue,
            len(rows),
            fmean(row[2] for row in rows),
            global_mean + venue_effects[venue],
        )
        for venue, rows in by_venue.items()
    ]


def _letters(text: str) -> str:
    return "".join(filter(str.isalpha, text))


def _within_one_edit(a: str, b: str) -> bool:
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def resolve_persons(profiles: list[tuple]) -> list[tuple]:
    """Compare (name, birth date, sex, country) profiles pairwise and cluster the matches."""
    normalized = {
        p: _letters(unicodedata.normalize("NFD", p[0].lower())) for p in profiles
    }
    clusters = {profile: {profile} for profile in profiles}
    for a, b in combinations(filter(normalized.get, profiles), 2):
        if a[2] != b[2]:
            continue
        if a[1] is None or b[1] is None:
            is_match = a[3] == b[3] != "Unknown" and normalized[a] == normalized[b]
        else:
            is_match = a[1] == b[1] and _within_one_edit(normalized[a], normalized[b])
        if is_match:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    result = []
    for profile, members in clusters.items():
        name, dob, _, country = min(
            members, key=lambda p: (p[1] is None, p[1], p[0], p[3])
        )
        result.append((*profile, name, dob, country, len(members)))
    return result


def similar_pairs(names: list[tuple]) -> dict[tuple, float]:
    """Find name pairs with trigram Jaccard similarity >= 0.7, blocking on sex and country."""
    pairs = {}
    for blocking_key, rows in group_by(names, lambda row: row[:2]).items():
        normalized = {row[2]: _letters(row[2].lower()) for row in rows}
        trigrams = {
            name: set(zip(text, text[1:], text[2:]))
            for name, text in normalized.items()
        }
        for a, b in combinations(sorted(filter(trigrams.get, trigrams)), 2):
            similarity = len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
            if similarity >= 0.7:
                pairs[*blocking_key, a, b] = similarity
    return pairs


def split_contents(records) -> dict[tuple, Counter]:
    """Return row multisets for the combined dataset and each split, keyed by (split, sex, name)."""
    contents = defaultdict(Counter)
    for record in records:
        contents["combined", None, "combined"][*record.values()] += 1
        sex = record["sex"]
        event_type = record["type"]
        event = record["normalized_discipline"]
        if event_type == "relays":
            del record["dob"], record["age_at_event"]
            global_name, split_keys = "relay_events", [("relay", sex, event)]
        else:
            global_name, split_keys = "individual_events", [
                ("type", sex, event_type),
                ("discipline", sex, event),
            ]
        for key in [
            ("global", None, global_name),
            *(key for key in split_keys if None not in key),
        ]:
            contents[key][*record.values()] += 1
    return contents
