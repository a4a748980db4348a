"""Resumable pushes; the senders and batches are made up for the test."""

import os
import uuid

import pytest

from fleetlake.plans.delivery import delivery_state, push_undelivered, read_ledger

BATCHES = "deviceId string, batch_no int, rows int, payload string"


def _sender(folder, answer):
    """Notes each post in a file of its own, then answers."""

    def send(batch_id, payload):
        with open(os.path.join(folder, uuid.uuid4().hex), "w") as note:
            note.write(batch_id)
        return answer(int(batch_id.rsplit("/", 1)[1]))

    return send


def _posts(folder):
    return sorted(open(os.path.join(folder, name)).read() for name in os.listdir(folder))


def _unsteady(number):
    if number % 3 == 2:
        raise ConnectionError("broken off")
    return (200, 503)[number % 3]


def _batches(spark, count=9, text="p"):
    return spark.createDataFrame([(d, n, 10, f"{text}{n}") for d in ("a/b", None) for n in range(count)], BATCHES)


def test_failed_batches_are_left_to_the_next_run(spark, tmp_path):
    ledger, posts = str(tmp_path / "ledger"), tmp_path / "posts"
    posts.mkdir()
    batches = _batches(spark)
    push_undelivered(batches, _sender(posts, _unsteady), ledger)
    push_undelivered(batches, _sender(posts, lambda n: 200), ledger)
    push_undelivered(batches, _sender(posts, lambda n: 200), ledger)
    assert len(_posts(posts)) == 2 * (3 + 6 * 2)
    first = {0: 200, 1: 503, 2: None}
    assert sorted(map(tuple, delivery_state(batches, ledger).collect()), key=str) == sorted(
        ((d, n, 10, 1 if n % 3 == 0 else 2, first[n % 3], 200) for d in ("a/b", None) for n in range(9)), key=str
    )
    assert {r.error for r in read_ledger(batches, ledger).where("status is null").collect()} == {"ConnectionError: broken off"}

    changed = _batches(spark, 1, "new")
    push_undelivered(changed, _sender(posts, lambda n: 200), ledger)
    assert len(_posts(posts)) == 32
    assert [r.attempts for r in delivery_state(changed, ledger).collect()] == [1, 1]


def test_a_killed_run_goes_on_without_posting_confirmed_batches_again(spark, tmp_path):
    ledger, before, after = str(tmp_path / "ledger"), tmp_path / "before", tmp_path / "after"
    before.mkdir()
    after.mkdir()
    batches = _batches(spark, 30)

    def dies(number):
        if len(os.listdir(before)) > 25:
            os._exit(1)
        return 200

    with pytest.raises(Exception):
        push_undelivered(batches, _sender(before, dies), ledger, posts_per_task=1)
    confirmed = read_ledger(batches, ledger).count()
    assert confirmed >= 15
    push_undelivered(batches, _sender(after, lambda n: 200), ledger)
    assert len(_posts(after)) == 60 - confirmed
    assert delivery_state(batches, ledger).where("last_status = 200").count() == 60


def test_no_batches(spark, tmp_path):
    batches = _batches(spark, 0)
    push_undelivered(batches, lambda i, p: 200, str(tmp_path / "ledger"))
    assert delivery_state(batches, str(tmp_path / "ledger")).count() == 0
