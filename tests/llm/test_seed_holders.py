"""Test matching of high-frequency seeds. The repetitive texts are synthetic."""

import random

import numpy as np
import pyarrow as pa

from keeperbook.llm import seed_holders
from keeperbook.llm.repeated_passages import RepeatConfig
from keeperbook.llm.texts import hash_strings, select_id_and_text
from keeperbook.llm.workspace import ScratchSpace
from tests.llm.support import make_documents_df, replace_words, generate_words
from tests.support import make_df, rows_of

TOLERANCE = RepeatConfig().tolerance


def make_repeated_word_holders(repeat_counts):
    """Build occurrence and probe rows for one seed, with one repeated-word text per count."""
    texts = [
        (
            n,
            f"a{n} {'la ' * count}z{n}",
            [(position, 0, False, 1) for position in range(1, count - 2)],
        )
        for n, count in enumerate(repeat_counts)
    ]
    occurrence_type = pa.struct(
        {"position": "int32", "seed": "int64", "asks": "bool", "blocks": "int64"}
    )
    row_type = pa.struct(
        {"doc_id": "int64", "text": "string", "marks": pa.list_(occurrence_type)}
    )
    batch = pa.RecordBatch.from_struct_array(pa.array(texts, row_type))
    batches = seed_holders._extract_seed_contexts([batch], TOLERANCE)
    occurrences = pa.Table.from_batches(batches).to_pandas()
    context_hashes = hash_strings(pa.array(occurrences.around)).view(np.int64)
    occurrences = occurrences.assign(block=0, follows=False, stretch=context_hashes)
    probes = occurrences.assign(asks=True, follows=occurrences.position > 1)
    return pa.concat_tables(map(pa.table, (occurrences, probes)))


def test_skips_pairwise_comparison_of_unalignable_occurrences(monkeypatch):
    rows = make_repeated_word_holders(
        [*random.Random(1).choices(range(31, 39), k=250), 55, 55]
    )
    original_alike = seed_holders._alike
    comparison_counts = []

    def alike_spy(probes, candidates, tolerance):
        comparison_counts.append(len(candidates))
        return original_alike(probes, candidates, tolerance)

    monkeypatch.setattr(seed_holders, "_alike", alike_spy)
    matches = seed_holders._match_probes(rows, TOLERANCE, len(rows)).to_pandas()
    assert set(matches.doc_id) == {250, 251}
    assert 250 in set(matches.source_doc_id)
    assert sum(comparison_counts) < len(rows)


def test_similarity_prefilter_has_no_false_negatives():
    rng = np.random.default_rng(2)
    original = rng.integers(1, 3_000, 200)
    contexts = np.array(
        [original[shift:][:156] for shift in rng.integers(0, 30, 77)], np.uint16
    )
    edit_mask = rng.random(contexts.shape) < rng.random((77, 1)) / 2
    contexts[edit_mask] = rng.integers(0, 3_000, edit_mask.sum())
    probe_indices, candidate_indices = np.divmod(np.arange(77 * 77), 77)
    is_similar = seed_holders._alike(
        contexts[probe_indices], contexts[candidate_indices], TOLERANCE
    )
    passes_prefilter = seed_holders._may_be_similar(
        contexts, contexts, TOLERANCE
    ).ravel()
    assert (
        is_similar.sum() > 500
        and passes_prefilter[is_similar].all()
        and not passes_prefilter.all()
    )


def test_partitioning_seed_across_tiles_preserves_matches(spark, monkeypatch):
    monkeypatch.setattr(seed_holders, "BLOCK_HOLDERS", 2)
    original = generate_words(11, 70)
    copies = [
        " ".join(replace_words(original, range(offset, 70, 12))) for offset in range(12)
    ]
    texts_df = select_id_and_text(make_documents_df(spark, copies))
    empty_df = make_df(spark, [], "doc_id long, first_word long, n_words long")
    with ScratchSpace(spark) as scratch:
        occurrences_df = seed_holders.find_uncovered_seed_occurrences(
            texts_df, empty_df, TOLERANCE, scratch
        )
        search_args = (
            occurrences_df.where("asks"),
            occurrences_df,
            TOLERANCE,
            1,
            scratch,
        )
        expected_df = seed_holders.find_first_partners(*search_args)
        monkeypatch.setattr(seed_holders, "TILE_BLOCKS", 2)
        assert (
            rows_of(seed_holders.find_first_partners(*search_args))
            == rows_of(expected_df)
            != []
        )
