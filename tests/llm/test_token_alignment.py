"""Token alignment against a direct count over whole texts, on rows built here."""

import hashlib
import os
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reviewlens.llm import token_alignment as T
from reviewlens.llm.piece_memory import PieceMemory

TEXTS = ["The house was quiet.", "The house was quiet.", "  two  blanks\n\n and\ttabs \r\n", "é 漢字 😀😀 naïve", None, "", " ", "\n",
         "holds ▁ itself", "<|endoftext|> and <s> are text", "x" * 3000, "un­usual\x1c marks\x00 here\xa0 too", "word " * 4000,
         "https://a.example/b?c=d&e=1234567", "don't stop, ok?!", "The end"]


def expected(texts, folder):
    """Encode each text whole, cut at shared byte ends and count links one by one."""
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    spelled = T.byte_alphabet()
    rows, docs = [], Counter()
    for text in texts:
        groups = []
        if text:
            ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            parts_a = [bytes(spelled[c] for c in a.id_to_token(i)) for i in ids_a]
            parts_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
            if b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
                left_a, left_b, group_a, group_b = list(zip(ids_a, parts_a)), list(zip(ids_b, parts_b)), [], []
                size_a = size_b = 0
                while left_a or left_b:
                    if size_a <= size_b:
                        i, part = left_a.pop(0)
                        group_a.append(i)
                        size_a += len(part)
                    else:
                        i, part = left_b.pop(0)
                        group_b.append(i)
                        size_b += len(part)
                    if size_a == size_b:
                        groups.append((group_a, group_b))
                        group_a, group_b = [], []
        links = [(x, y) for some_a, some_b in groups for x in some_a for y in some_b]
        docs.update(set(links))
        rows.append((groups, links))
    best = {}
    for (x, _), n in docs.items():
        best[x] = max(best.get(x, 0), n)
    for groups, links in rows:
        said = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        yield (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links), sum(docs[p] == best[p[0]] for p in links),
               sum(docs[p] for p in links), hashlib.sha256(said.encode()).hexdigest() if said else "")


def test_memory_keeps_frequent_pieces_within_its_limit():
    memory, asked = PieceMemory(20_000), []

    def work(pieces):
        asked.extend(pieces)
        return [piece.upper() for piece in pieces]

    for i in range(500):
        known = memory.learn({"often", f"rare {i}"}, work)
        assert known["often"] == "OFTEN" and known[f"rare {i}"] == f"RARE {i}"
    assert asked.count("often") == 1 and len(memory.known) + len(memory.older) < 250


def test_many_links_are_counted_in_steps(monkeypatch):
    ids, highs = (np.arange(9) % 4, np.arange(7) % 3), (np.array([1, 5, 9]), np.array([3, 4, 7]))
    whole = T.linked_pairs(ids, highs)
    monkeypatch.setattr(T, "LINKS_AT_ONCE", 2)
    steps = T.linked_pairs(ids, highs)
    assert whole[1].sum() == 3 + 4 + 12 and all((a == b).all() for a, b in zip(whole, steps, strict=True))
