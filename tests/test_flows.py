"""Ways between pages against brute-force versions."""

import collections
import datetime as dt
import random

import duckdb
import numpy as np
import pandas as pd
import pytest

from clickpulse.operators import flows
from clickpulse.plans import events
from clickpulse.session import prepare_session
from tests.frames import assert_matches, duck

START = dt.datetime(2025, 3, 1, 20)


def made_up_events(seed: int, n: int) -> list[tuple]:
    """Few users, pages and times, so that ties, repeats and gaps of exactly a day are common."""
    draw = random.Random(seed)
    return [
        (draw.choice(["page_view", "page_view", "button_click", "scroll"]), draw.randint(1, 4), draw.choice(["/a", "/b", "/c", ""]),
         START + dt.timedelta(hours=draw.choice([1, 3, 6]) * draw.randint(0, 30)))
        for _ in range(n)
    ]


@pytest.mark.parametrize("seed, n", [(1, 40), (2, 90), (3, 25), (4, 60)])
def test_funnel_with_ties_and_repeats(spark, seed, n):
    prepare_session(spark)
    rows = made_up_events(seed, n)
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    frame = pd.DataFrame(rows, columns=["event_type", "user_id", "page_url", "timestamp"])
    frame["timestamp"] = frame["timestamp"].dt.tz_localize("UTC")
    con.register("web_events", frame)
    got = flows.page_click_funnel(spark.createDataFrame(rows, "event_type string, user_id long, page_url string, timestamp timestamp"))
    assert_matches(got, events.PAGE_CLICK_FUNNEL_SQL, con)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_funnel_matches_duckdb_sql(spark, data_root, scale):
    sf_dir = f"{data_root}/{scale}"
    assert_matches(events.page_click_funnel(spark, sf_dir), events.PAGE_CLICK_FUNNEL_SQL, duck(sf_dir))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_flow_rank_solves_its_equations(spark, data_root, scale):
    sf_dir = f"{data_root}/{scale}"
    visits = collections.defaultdict(list)
    for row in events.stored_events(spark, sf_dir).collect():
        if row.timestamp.year > 1970:
            visits[row.user_id].append((row.timestamp, row.page_url))
    pages = sorted({page for own in visits.values() for _, page in own})
    number = {page: i for i, page in enumerate(pages)}
    moves = np.zeros((len(pages), len(pages)))
    for own in visits.values():
        own.sort()
        for (_, a), (_, b) in zip(own, own[1:]):
            moves[number[a], number[b]] += a != b
    left = moves.sum(axis=1)
    way = np.where(left[:, None] > 0, moves / np.maximum(left, 1)[:, None], 1 / len(pages))
    exact = np.linalg.solve(np.eye(len(pages)) - 0.85 * way.T, np.full(len(pages), 0.15 / len(pages)))
    got = {r.page_url: r.page_rank for r in events.page_flow_rank(spark, sf_dir).collect()}
    assert got.keys() == number.keys() and abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[page] / exact[i] - 1) for page, i in number.items()) < 1e-3


def test_flow_rank_settles_in_few_rounds_and_shuffles_no_names(spark):
    prepare_session(spark)
    names = [f"/{i}/" + "long" * 50 for i in range(40)]
    draw = random.Random(7)
    moves = [(a, b, draw.randint(1, 9)) for a in names[:-2] for b in draw.sample(names, 12) if a != b]  # two pages are never left
    tables = []

    def store(df):
        tables.append(df.columns)
        return df.localCheckpoint()

    pages = spark.createDataFrame([(name,) for name in names], "page_url string")
    got = flows.flow_rank(pages, spark.createDataFrame(moves, "source string, target string, moves long"), store).collect()
    assert len(got) == 40 and abs(sum(row.page_rank for row in got) - 1) < 1e-9
    assert sum("page_url" in columns for columns in tables) == 1
    assert sum("weight" in columns for columns in tables) <= 4
