"""Live jobs on made-up messages: the same result however they are cut into micro-batches and restarts."""

import json
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from botsieve.sources.topic import ACTION_TOPIC, MESSAGE_SCHEMA, stream_from_offsets
from botsieve.streaming.attribution import drain_attribution
from botsieve.streaming.guarded import drain_guarded_detector
from botsieve.streaming.incidents import drain_board

DAY = datetime(2026, 11, 2, tzinfo=timezone.utc)
START = int(DAY.timestamp())
YEAR_2030 = 1_900_000_000


def message(offset, arrived, payload, partition=0):
    body = payload if isinstance(payload, bytes) else json.dumps(payload).encode()
    return None, body, ACTION_TOPIC, partition, offset, DAY + timedelta(seconds=arrived), 1


def made_up_topic(n=1500, seconds=20_000):
    """Clicks and views of a few addresses, two of them bots at times, with resends, late ones and wrong clocks."""
    rng = random.Random(8)
    rows = []
    for offset, arrived in enumerate(sorted(rng.uniform(0, seconds) for _ in range(n))):
        bot = 3000 < arrived < 5000 or 9000 < arrived < 9400
        event = int(arrived) - rng.choice([0, 0, 0, 1, 40, 1500])
        action = {"unix_time": START + event, "category_id": rng.choice([1, 2, None]), "ip": "bot" if bot and rng.random() < 0.9 else rng.choice("abc"),
                  "type": rng.choice(["click", "click", "view", "other"]), "n": offset}
        if offset % 97 == 5:
            action["unix_time"] = rng.choice([0, YEAR_2030, START + int(arrived) + 61, START + int(arrived) - 3700])
        rows.append(message(offset, arrived, rows[-3][1] if offset % 50 == 7 else action))
    return rows


@pytest.fixture(scope="module")
def topic():
    return made_up_topic()


def results(spark, scratch, drain, rows, cuts):
    """What ``drain`` returns when the rows land in parts and the job is restarted for each."""
    for k, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        spark.createDataFrame(rows[a:b], MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing/{k}")
        found = drain(spark, f"{scratch}/landing/*", f"{scratch}/job")
    return Counter(map(tuple, found.collect()))


def trusted(rows):
    for _, body, _, partition, offset, arrived, _ in rows:
        action = json.loads(body)
        if -3600 <= action["unix_time"] - arrived.timestamp() <= 60:
            yield partition, offset, body, action


def flagged(rows):
    windows = {}
    for action in {body: action for _, _, body, action in trusted(rows)}.values():
        windows.setdefault((action["ip"], action["unix_time"] // 300 * 300), []).append(action)
    horizon = max(a["unix_time"] for w in windows.values() for a in w) - 3660
    for (ip, start), actions in windows.items():
        types = Counter(a["type"] for a in actions)
        if (len(actions) > 30 or types["click"] / max(types["view"], 1) > 5) and start + 300 <= horizon:
            yield ip, start, len(actions), types["click"], types["view"]


@pytest.mark.parametrize("cuts", [[], [400, 401, 900]])
def test_alerts_survive_wrong_clocks_resends_and_restarts(spark, scratch, topic, cuts):
    wanted = Counter((ip, datetime.fromtimestamp(start, timezone.utc).replace(tzinfo=None), *counts) for ip, start, *counts in flagged(topic))
    assert len(wanted) > 5 and results(spark, scratch, drain_guarded_detector, topic, cuts) == wanted
    aside = spark.read.parquet(f"{scratch}/job/quarantine")
    assert {r["msg_offset"] for r in aside.collect()} == {r[4] for r in topic} - {offset for _, offset, _, _ in trusted(topic)}
    assert {r["fault"] for r in aside.collect()} == {"ahead", "late"}


@pytest.mark.parametrize("cuts", [[], [500, 800]])
def test_board_joins_windows_across_restarts(spark, scratch, topic, cuts):
    incidents = []
    for ip, start, events, _, _ in sorted(flagged(topic)):
        if incidents and incidents[-1][0] == ip and incidents[-1][2] == start:
            incidents[-1][2:] = [start + 300, incidents[-1][3] + 1, incidents[-1][4] + events, max(incidents[-1][5], events)]
        else:
            incidents.append([ip, start, start + 300, 1, events, events])
    board = results(spark, scratch, drain_board, topic, cuts)
    assert Counter((ip, int(a.timestamp()), int(b.timestamp()), *rest) for ip, a, b, *rest, _ in board) == Counter(map(tuple, incidents))
    horizon = max(action["unix_time"] for _, _, _, action in trusted(topic)) - 3660
    assert all(row[-1] == (row[2].timestamp() + 300 > horizon) for row in board)


@pytest.mark.parametrize("cuts", [[], [300, 1200]])
def test_clicks_find_the_view_before(spark, scratch, topic, cuts):
    rows = list(trusted(topic))
    latest, wanted = max(action["unix_time"] for *_, action in rows), Counter()
    for partition, offset, _, click in rows:
        if click["type"] == "click" and click["unix_time"] + 7200 < latest:
            views = [v["unix_time"] for *_, v in rows if v["type"] == "view" and v["category_id"] == click["category_id"] is not None
                     and v["ip"] == click["ip"] and 0 <= click["unix_time"] - v["unix_time"] <= 300]
            category = click["category_id"] and str(click["category_id"])
            wanted[partition, offset, click["unix_time"], click["ip"], category, max(views, default=None)] += 1
    assert results(spark, scratch, drain_attribution, topic, cuts) == wanted


def test_attribution_holds_only_what_can_match(spark, scratch):
    sent = [(810, "view"), (820, "click"), (8000, "view"), (8050, "other")]  # the last one makes the click final
    rows = [message(n, at, {"unix_time": START + at, "category_id": 1, "ip": "a", "type": kind}) for n, (at, kind) in enumerate(sent)]
    assert results(spark, scratch, drain_attribution, rows, []) == Counter([(0, 1, START + 820, "a", "1", START + 810)])
    assert spark.read.format("statestore").load(f"{scratch}/job/checkpoints/clicks").count() == 1


@pytest.mark.parametrize("start,wanted", [("earliest", {0, 1, 2, 3, 10, 11}), ("latest", {2, 3, 11}), ({ACTION_TOPIC: {0: 1}}, {1, 2, 3, 10, 11})])
def test_streams_start_at_offsets_and_read_each_message_once(spark, scratch, start, wanted):
    def land(name, rows):
        spark.createDataFrame([message(*r) for r in rows], MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing/{name}")

    def read():
        stream = stream_from_offsets(spark, f"{scratch}/landing/*", ACTION_TOPIC, start, f"{scratch}/starts", max_files_per_trigger=1)
        writer = stream.select("msg_offset").writeStream.option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True)
        writer.format("parquet").option("path", f"{scratch}/out").start().awaitTermination()

    land("a", [(0, 1, {}), (1, 2, {}), (10, 1, {}, 1)])
    read()
    land("b", [(2, 3, {}), (11, 3, {}, 1)])  # arrives while the stream is down
    land("c", [(3, 4, {})])
    read()
    assert sorted(r["msg_offset"] for r in spark.read.parquet(f"{scratch}/out").collect()) == sorted(wanted)
