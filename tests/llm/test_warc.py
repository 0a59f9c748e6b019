import base64
import gzip
import hashlib
import io
import random
from collections import Counter
from pathlib import Path

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, to_multiset, table
from wickwork.llm import queries, warc
from wickwork.llm.tables import SCHEMAS, read_corpus_table
from wickwork.llm.warc_records import (
    decode_records,
    encode_record,
    compute_labelled_digest,
)

COLUMNS = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def expected_records(pages, min_revisit_bytes=0):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            other_id for other_id, _, text in pages if (text or "") == (html or "")
        ]
        canonical_id = min(
            (other_id for other_id in matching_ids if other_id is not None),
            default=None,
        )
        is_revisit = (
            page_id not in (None, canonical_id) and len(payload) >= min_revisit_bytes
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = ("revisit", canonical_id) if is_revisit else ("response", None)
        yield page_id, len(payload), digest, *type_and_ref


@pytest.fixture(scope="module")
def odd_pages():
    # Synthetic record headers, used as a payload and a URL to test header injection.
    fake_headers = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"
    texts = [*EDGE_CASE_TEXTS, fake_headers, "one", "Two WORDS", EDGE_CASE_TEXTS[-1]]
    pages = [
        (50 - index, f"http://example.com/{index}", t) for index, t in enumerate(texts)
    ]
    return [
        *pages,
        pages[3],
        pages[7],
        (-7, None, "one"),
        (None, "", "one"),
        (60, fake_headers, "x"),
    ]


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_edge_case_pages_round_trip(spark, folder, odd_pages, min_revisit_bytes):
    pages_df = table(spark, odd_pages, SCHEMAS["pages"], clashing=True)
    records_df = warc.read_archives(
        warc.write_archives(pages_df, folder.path, min_revisit_bytes)
    )
    assert to_multiset(records_df, *COLUMNS) == Counter(
        expected_records(odd_pages, min_revisit_bytes)
    )

    rows = records_df.collect()
    html_by_page_id = {page_id: (text or "").encode() for page_id, _, text in odd_pages}
    payload_by_record_id = {
        r.fields["warc-record-id"]: r.payload
        for r in rows
        if r.record_type == "response"
    }
    for row in rows:
        source_id = row.fields.get("warc-refers-to", row.fields["warc-record-id"])
        assert (
            row.fault is None
            and payload_by_record_id[source_id] == html_by_page_id[row.page_id]
        )


def test_round_trip_query_returns_all_pages(spark, sample_dir):
    pages = read_corpus_table(spark, sample_dir, "pages").collect()
    actual_df = queries.warc_round_trip(spark, sample_dir)
    assert to_multiset(actual_df, *COLUMNS) == Counter(expected_records(pages))


def test_archives_are_standard_gzip_and_listed_by_directory(spark, tmp_path):
    output_dir = tmp_path / "with space"
    pages_df = table(
        spark, [(n, "http://example.com/", str(n)) for n in range(20)], SCHEMAS["pages"]
    )
    warc.write_archives(pages_df, f"file://{output_dir}")
    contents = [
        gzip.decompress(file.read_bytes()) for file in Path(output_dir).iterdir()
    ]
    assert sum(content.count(b"WARC/1.1\r\n") for content in contents) == 20
    assert warc.read_archives(warc.list_archives(spark, str(output_dir))).count() == 20
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(output_dir))


def test_empty_input_produces_no_records(spark, folder):
    archives = warc.write_archives(table(spark, [], SCHEMAS["pages"]), folder.path)
    assert warc.read_archives(archives).isEmpty()


def make_record(payload, **fields):
    return encode_record({"WARC-Type": "resource", **fields}, payload)


@pytest.mark.parametrize("read_bytes", [1, 5, 4096])
def test_records_and_offsets_are_independent_of_read_size(read_bytes):
    payloads = [b"", random.Random(0).randbytes(3000), b"a" * 20_000, b"\r\n\r\n"]
    members = [make_record(payload) for payload in payloads]
    records = list(decode_records(io.BytesIO(b"".join(members)), read_bytes))
    assert [(record["payload"], record["fault"]) for record in records] == [
        (p, None) for p in payloads
    ]
    assert [record["offset"] for record in records] == [
        sum(map(len, members[:n])) for n in range(4)
    ]


def make_corrupted_record(old, new):
    return gzip.compress(gzip.decompress(make_record(b"payload")).replace(old, new))


# Synthetic gzip members, deliberately corrupted.
@pytest.mark.parametrize(
    ("member", "fault"),
    [
        (make_corrupted_record(b"payload", b"pAyload"), "bad_block_digest"),
        (
            make_record(b"a", **{"WARC-Payload-Digest": compute_labelled_digest(b"b")}),
            "bad_payload_digest",
        ),
        (make_corrupted_record(b"Length: 7", b"Length: 6"), "bad_length"),
        (make_corrupted_record(b"Length: 7", b"Length: 99999999999"), "bad_length"),
        (make_corrupted_record(b"Length: 7", b"Length: -7"), "bad_header"),
        (gzip.compress(b"no record"), "bad_header"),
        (make_record(b"payload")[:-8] + bytes(8), "bad_gzip"),
        (b"junk \x1f\x8b\x08 junk \x1f", "bad_gzip"),
    ],
)
def test_reports_corruption_without_losing_adjacent_records(member, fault):
    records = decode_records(
        io.BytesIO(make_record(b"before") + member + make_record(b"after")), 16
    )
    assert [record["fault"] or record["payload"] for record in records] == [
        b"before",
        fault,
        b"after",
    ]


def test_recovers_complete_records_from_truncated_file():
    records = decode_records(
        io.BytesIO(make_record(b"whole") + make_record(b"cut")[:-20])
    )
    assert [record["fault"] for record in records] == [None, "truncated"]


def test_accepts_hex_sha256_digests_from_other_writers():
    digest = "sha-256:" + hashlib.sha256(b"x").hexdigest()
    (record,) = decode_records(
        io.BytesIO(make_record(b"x", **{"WARC-Payload-Digest": digest}))
    )
    assert record["fault"] is None
