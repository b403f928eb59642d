"""Texts with odd content for the operator tests."""

# Made up: texts with odd content, as (doc_id, text).
ODD_TEXTS = [
    (1, None), (2, ""), (3, " \t\n\x0b\r "), (4, "one"), (5, "a b\x00c \x85 d e"),
    (6, "Ünïcode ΣΑΣ 日本語 🎉🎉 ½ é"), (7, "same " * 400), (8, "same " * 400),
    (9, "x" * 50_000), (10, " ".join(f"w{i}" for i in range(60_000))),
]
