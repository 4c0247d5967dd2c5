from leadlens.llm.worker_cache import once_per_worker


def test_later_tasks_of_a_worker_find_the_value(spark):
    def work(batches):
        made = []
        once_per_worker("test value", "first", lambda: made.append(1))
        for batch in batches:
            yield batch.slice(0, len(made))

    built = spark.range(0, 64, 1, 64).mapInArrow(work, "id long").count()  # one row for each task that built it
    assert 1 <= built < 64


def test_a_new_version_replaces_the_old_value():
    assert once_per_worker("numbers", "a", lambda: 1) == 1
    assert once_per_worker("numbers", "a", lambda: 2) == 1
    assert once_per_worker("numbers", "b", lambda: 3) == 3
    assert once_per_worker("numbers", "a", lambda: 4) == 4
