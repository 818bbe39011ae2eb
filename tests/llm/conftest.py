from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def corpus_folder(samples: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the smallest sample corpus plus edge-case texts with extreme IDs, and return its folder."""
    folder = tmp_path_factory.mktemp("corpus")
    for table in ("labels", "pages"):
        pq.write_table(
            pq.read_table(samples / "sf0.001" / f"{table}.parquet"),
            folder / f"{table}.parquet",
        )
    sample_docs = pq.read_table(samples / "sf0.001" / "documents.parquet")
    edge_case_docs = [
        {"doc_id": (-1) ** i * (2**62 + i), "text": text}
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    pq.write_table(
        pa.concat_tables(
            [sample_docs, pa.Table.from_pylist(edge_case_docs, sample_docs.schema)]
        ),
        folder / "documents.parquet",
    )
    return str(folder)


@pytest.fixture(scope="session")
def corpus_texts(corpus_folder: str) -> dict[int, str]:
    """Return the corpus texts keyed by document ID, with nulls replaced by empty strings."""
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{corpus_folder}/documents.parquet").to_pylist()
    }
