"""The Merkle manifest against trees built in plain Python."""

from __future__ import annotations

import hashlib

from vitrine.llm.manifest import FANOUT, manifest, row_digest

SCHEMA = "id long, group string, digest string, claimed string"


def _h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes):
    """Root, and for each leaf the (left, right) texts beside its path."""
    paths, spots = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + FANOUT] for i in range(0, len(nodes), FANOUT)]
        for path, (k, at) in zip(paths, enumerate(spots), strict=True):
            run, own = runs[at // FANOUT], at % FANOUT
            path.append(("".join(run[:own]), "".join(run[own + 1:])))
            spots[k] = at // FANOUT
        nodes = [_h("".join(run)) for run in runs]
    return nodes[0], paths


def _expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(row[1], []).append(row)
    trees = [_tree([r[2] for r in members]) for members in groups.values()]
    root, tops = _tree([subroot for subroot, _ in trees])
    for members, (subroot, paths), top in zip(groups.values(), trees, tops, strict=True):
        for (i, _, digest, claimed), path in zip(members, paths, strict=True):
            node = claimed
            for left, right in path + top:
                node = node and _h(left + node + right)
            proof = _h("".join(left + right for left, right in path + top))
            yield i, digest, subroot, root, proof, node, node == root


def _key(row):
    return tuple((x is not None, x) for x in row)


def test_roots_and_proofs_match_plain_trees(spark):
    sizes = {None: 3, "": 1, "a": 16, "b": 17, "ä": 300, "z": 33, **{f"s{k}": 1 for k in range(20)}}
    rows = [(k, group, _h(f"{group}{k}"), _h(f"{group}{k}") if k % 5 else _h("changed")) for group, n in sizes.items() for k in range(n)]
    rows += [(7, "a", _h("again"), _h("again")), (None, "a", _h("no id"), None)]
    got = manifest(spark.createDataFrame(rows[::-1], SCHEMA)).collect()
    assert sorted(map(tuple, got), key=_key) == sorted(_expected(rows), key=_key)


def test_one_row_is_its_own_root(spark):
    (got,) = manifest(spark.createDataFrame([(1, None, _h("x"), _h("x"))], SCHEMA)).collect()
    assert got["root"] == got["subroot"] == _h("x") and got["verified"] and got["proof_sha256"] == _h("")


def test_no_rows(spark):
    assert manifest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_row_digests_tell_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "é"), ("-", "é"), ("", None)], "x string, y string")
    got = [r[0] for r in rows.select(row_digest(rows["x"], rows["y"])).collect()]
    assert got == [_h(t) for t in ("2:ab1:c", "1:a2:bc", "-2:é", "1:-2:é", "0:-")]
