"""Pure-Python reference implementation of the Merkle manifest, computed level by level."""

from hashlib import sha256


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def hash_leaf(doc_id, text=None, lang=None, source=None, n_chars=None):
    fields = doc_id, source, lang, n_chars, text
    return digest(
        *("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def tree(nodes, fan_out):
    """Return the Merkle root and each leaf's inclusion proof as (left, right) sibling hashes."""
    proofs, indices = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for proof, index in zip(proofs, indices):
            group, offset = groups[index // fan_out], index % fan_out
            proof.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        nodes, indices = [digest(*group) for group in groups], [
            index // fan_out for index in indices
        ]
    return nodes[0], proofs


def manifest(rows, fan_out=8):
    """Yield each row (doc_id, text, lang, source, n_chars) with its leaf, subroot, root and proof."""
    rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0], hash_leaf(*row)))
    langs = sorted(
        {row[2] for row in rows}, key=lambda v: (v is not None, (v or "").encode())
    )
    lang_groups = [[row for row in rows if row[2] == lang] for lang in langs]
    subtrees = [
        tree([hash_leaf(*row) for row in lang_rows], fan_out)
        for lang_rows in lang_groups
    ]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], fan_out)
    for lang_rows, (subroot, proofs), subroot_proof in zip(
        lang_groups, subtrees, subroot_proofs
    ):
        for row, proof in zip(lang_rows, proofs):
            yield row, hash_leaf(*row), subroot, root, proof + subroot_proof
