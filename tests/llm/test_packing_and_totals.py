from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from vendorlens.llm import token_totals
from vendorlens.llm.packing import SEQUENCE, best_fit, packed


def test_pieces_hold_every_id_once_and_sequences_have_no_gaps(odd, empty, tokenizer):
    encoder = Tokenizer.from_str(tokenizer)
    wanted = sorted((str(r["doc_id"]), piece, at, len(own), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in own)))
                    for r in odd.collect()
                    for ids in [encoder.encode(r["text"] or "", add_special_tokens=False).ids + [1]]
                    for piece, at in enumerate(range(0, len(ids), SEQUENCE)) for own in [ids[at:at + SEQUENCE]])
    rows = packed(odd, tokenizer).collect()
    assert sorted((str(r["doc_id"]), r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == wanted
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= SEQUENCE
    assert packed(empty, tokenizer).count() == 0


def test_best_fit_needs_few_bins():
    lengths = np.random.default_rng(3).integers(1, 3000, 5000)
    bins = best_fit(lengths)
    assert np.bincount(bins, lengths).max() <= SEQUENCE
    assert bins.max() + 1 <= 1.02 * np.ceil(lengths.sum() / SEQUENCE)


def test_totals_follow_inserts_revisions_and_deletes(spark, odd, tokenizer, tmp_path):
    ledger = str(tmp_path)

    def found():
        return {tuple(r)[:3]: tuple(r)[3:] for r in token_totals.totals(spark, ledger).collect()}

    def recounted(counts):
        sums = defaultdict(lambda: (0, 0))
        for r in counts.collect():
            key = (r["source"], r["lang"], r["tokenizer_version"])
            sums[key] = (sums[key][0] + 1, sums[key][1] + r["tokens"])
        return dict(sums)

    counts = token_totals.counted(odd, tokenizer, "v1")
    assert token_totals.commit(ledger, "a", token_totals.inserted(counts))
    assert found() == recounted(counts)
    assert not token_totals.commit(ledger, "a", token_totals.inserted(counts))
    assert found() == recounted(counts)
    longer = counts.selectExpr("doc_id", "source", "lang", "tokens + 5 AS tokens", "'v2' AS tokenizer_version")
    token_totals.commit(ledger, "b", token_totals.revised(counts, longer))
    assert found() == recounted(longer)
    token_totals.commit(ledger, "c", token_totals.deleted(longer))
    assert found() == {}
