import base64
import hashlib

from leadlens.llm.warc import read_archive, write_archive


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip_with_copies_and_odd_bodies(spark, scratch):
    bodies = ["<p>one</p>", "<p>one</p>", None, "", "line\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nxyz\r\n\r\n", "é😀" * 700,
              "ends with line feed\n", "\n", "<p>one</p>"]
    rows = [(i, "http://a b/\n" if i % 2 else None, body, "x") for i, body in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    write_archive(pages, f"{scratch}/pages", chunk_chars=100)
    chunks = read_archive(spark, f"{scratch}/pages", chunk_bytes=64).collect()
    ends = {int(r["record_id"]): r for r in chunks if r["last"]}
    assert sorted(ends) == list(range(len(bodies)))
    first = {}
    for i, body in enumerate(bodies):
        first.setdefault(body or "", i)
        row = ends[i]
        assert (row["payload_bytes"], row["payload_digest"]) == (len((body or "").encode()), digest(body))
        origin = first[body or ""]
        assert (row["record_type"], row["refers_to"]) == (("response", None) if origin == i else ("revisit", str(origin)))
        parts = sorted((r["chunk_no"], bytes(r["data"])) for r in chunks if int(r["record_id"]) == i)
        assert [k for k, _ in parts] == list(range(len(parts)))
        assert b"".join(data for _, data in parts).decode() == ((body or "") if origin == i else "")


def test_very_long_body_in_many_parts(spark, scratch):
    """Characters of one to four bytes take turns, with line ends between them."""
    body = "aé\n😀\r一" * 300_000
    write_archive(spark.createDataFrame([(1, "u", body)], "page_id long, url string, html string"), f"{scratch}/pages",
                  chunk_chars=1000)
    end = read_archive(spark, f"{scratch}/pages", with_data=False).where("last").collect()
    assert [(row["payload_bytes"], row["payload_digest"]) for row in end] == [(len(body.encode()), digest(body))]


def test_small_bodies_can_all_be_responses(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "same"), (2, "u", "same"), (3, "u", "longer"), (4, "u", "longer")],
                                  "page_id long, url string, html string")
    write_archive(pages, f"{scratch}/pages", min_revisit_bytes=5)
    got = {r["record_id"]: r["refers_to"] for r in read_archive(spark, f"{scratch}/pages").collect()}
    assert got == {"1": None, "2": None, "3": None, "4": "3"}


def test_empty_table(spark, scratch):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/pages")
    assert read_archive(spark, f"{scratch}/pages").count() == 0
