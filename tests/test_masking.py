"""Masked tables keep their links, repeats and other columns."""

from __future__ import annotations

from collections import Counter

from ledgerlens.model import TABLE_NAMES
from ledgerlens.plans.masking import IDS, mask_tables, masked_rows
from ledgerlens.plans.quality import foreign_key_report
from ledgerlens.sources.tables import read_declared


def test_masked_tables_keep_their_links(spark, odd, tmp_path):
    one, other, again = (str(tmp_path / x) for x in ("one", "other", "again"))
    for path, secret in ((one, "a made-up secret"), (again, "a made-up secret"), (other, "another")):
        mask_tables(spark, odd, path, secret)
    assert foreign_key_report(spark, one).collect() == foreign_key_report(spark, odd).collect()
    for name in TABLE_NAMES:
        real, masked = read_declared(spark, odd, name), read_declared(spark, one, name)
        assert masked.schema == real.schema
        plain = [c for c in real.columns if c not in (*IDS, "customer_name")]
        assert Counter(map(tuple, real.select(plain).collect())) == Counter(map(tuple, masked.select(plain).collect()))
        for c in set(real.columns) & {*IDS, "customer_name"}:
            counts = [Counter(r[0] for r in t.select(c).collect()) for t in (real, masked)]
            assert sorted(counts[0].values()) == sorted(counts[1].values()) and counts[0][None] == counts[1][None]
            assert not (counts[0].keys() & counts[1].keys()) - {None}
            if c in IDS:
                assert max(len(x or "") for x in counts[1]) <= 20
    rows = [[r.asDict() for r in masked_rows(spark, path).collect()] for path in (one, again, other)]
    assert Counter(map(str, rows[0])) == Counter(map(str, rows[1]))
    ids = [{r[c] for r in own for c in IDS} - {None} for own in rows]
    assert ids[0] == ids[1] and not ids[0] & ids[2]
