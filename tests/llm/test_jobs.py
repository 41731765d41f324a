"""Test that every corpus job handles tables in which all columns except the ID are null."""

from hashlib import sha256
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hallwatch.llm import jobs
from tests.llm.corpora import corpus_dir

END_CRC = crc32(bytes([2, 0, 0, 0]))
EMPTY_SHA256 = sha256().hexdigest()
EMPTY_SHA1 = "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
EXPECTED = {
    jobs.language_model_scores: [(1, 0, 0.0, None), (50, 0, 0.0, None)],
    jobs.near_copies: [(1, "0" * 16, 1), (50, "0" * 16, 1)],
    jobs.source_mix: [(1, 0, 0, 0.0, 0, None), (50, 0, 0, 0.0, 0, None)],
    jobs.quality_scores: [(1, False, 0.5, 1), (50, False, 0.5, 1)],
    jobs.exact_copies: [(1, 1, 2, True, EMPTY_SHA256), (50, 1, 2, False, EMPTY_SHA256)],
    jobs.archived_pages: [
        (1, 0, EMPTY_SHA1, "response", None),
        (50, 0, EMPTY_SHA1, "revisit", 1),
    ],
    jobs.stored_tokens: [(1, 0, 1, END_CRC), (50, 1, 1, END_CRC)],
    jobs.piece_ids: [(1, [], 0, True), (50, [], 0, True)],
    jobs.license_scan: [(1, None, None, []), (50, None, None, [])],
    jobs.similar_vectors: [],
    corpus_pipeline.run: [],
}


@pytest.fixture(scope="module")
def results(ahead, new_session, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("hollow")
    for name in ("documents", "labels", "pages", "embeddings"):
        schema = pq.read_schema(f"{corpus_dir()}/{name}.parquet")
        table = pa.Table.from_pylist(
            [{schema.names[0]: row_id} for row_id in (50, 1)], schema
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return ahead(lambda job: job(new_session(), str(data_dir)).collect())


@pytest.mark.parametrize("job", EXPECTED)
def test_null_rows_produce_expected_results(request, results, job):
    assert sorted(results[request.node.name].result()) == EXPECTED[job]
