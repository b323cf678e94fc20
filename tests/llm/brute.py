"""Plain Python versions of the corpus operators, for small inputs."""

import hashlib
import re
import zlib

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def fingerprint(text, k=4):
    w = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not w:
        return 0
    grams = [" ".join(w[i : i + k]) for i in range(max(1, len(w) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_groups(prints, bits=4):
    """{doc_id: smallest doc_id reachable}, from {doc_id: fingerprint}."""
    parent = {d: d for d in prints}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    ids = sorted(prints)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= bits:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {d: root(d) for d in ids}


def without_repeats(texts, size=50):
    """{doc_id: (n_words, n_removed, sha256)} from {doc_id: text}."""
    first, out = {}, {}
    for d in sorted(texts):
        w = words(texts[d])
        own, gone = [tuple(w[i : i + size]) for i in range(len(w) - size + 1)], set()
        for i, window in enumerate(own):
            if first.get(window, d) < d:
                gone.update(range(i, i + size))
        for window in own:
            first.setdefault(window, d)
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out[d] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def luhn(digits):
    twice = [int(c) * 2 for c in digits[-2::-2]]
    return (sum(int(c) for c in digits[::-2]) + sum(x - 9 if x > 9 else x for x in twice)) % 10 == 0


def basic_spans(text):
    """[(start, order, end, kind)] of the four basic kinds."""
    text, out = text or "", []
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    for order, (kind, pattern, good) in enumerate(rules):
        out += [(m.start(), order, m.end(), kind) for m in re.finditer(pattern, text) if good(m[0])]
    return sorted(out)


def span_digest(spans):
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, b, k in spans).encode()).hexdigest()


def mix_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """{source: target} from {source: words}, resharing what is over until nothing is."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, active = {}, share * sum(sizes.values()), set(order)
    while active:
        total = sum(weight[s] for s in active)
        over = {s for s in active if left * weight[s] / total > most * sizes[s]}
        if not over:
            target |= {s: left * weight[s] / total for s in active}
            break
        for s in over:
            target[s] = most * sizes[s]
        left -= sum(target[s] for s in over)
        active -= over
    return target


def token_rows(texts, encode, end_id=0):
    """[(doc_id, start, n_tokens, crc32)] from {doc_id: text}."""
    out, start = [], 0
    for d in sorted(texts):
        ids = [*encode(texts[d] or ""), end_id]
        out.append((d, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    return out


def shingle_groups(texts, k=3, percent=85):
    """{doc_id: (shingles, smallest doc_id reachable)}, comparing all pairs."""
    sets = {}
    for d, t in texts.items():
        w = words("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
        sets[d] = {" ".join(w[i : i + k]) for i in range(max(1, len(w) - k + 1))} if w else set()
    group = {d: d for d in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d]) for d in texts}


def variants(texts, slip=97):
    """{word: (form, root, n, n_near, form_n)} by comparing all words."""
    counts = {}
    for d, t in texts.items():
        for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{d}:{run}".encode())
            if h % slip == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] = counts.get(run, 0) + 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    found = {}
    for w, n in counts.items():
        around = sorted((-counts[x], x) for x in counts if near(w, x))
        usual = around[0][1] if around and -around[0][0] >= 2 * n else None
        found[w] = (usual, n, len(around), counts.get(usual))
    out = {}
    for w, (form, n, n_near, form_n) in found.items():
        root = w
        while found[root][0]:
            root = found[root][0]
        out[w] = (form, root, n, n_near, form_n)
    return out


def holds_item(text, item, edit_rate):
    """Whether some part of ``text`` is within the edits that ``item`` allows; short items must be whole words."""
    text, item = text.lower(), item.strip().lower()
    if len(item) < 10:
        edge = "" if ord(item[0]) >= 0x2E80 else r"(?:(?<![^\W_])|(?![^\W_]))"
        end = "" if not edge else r"(?:(?![^\W_])|(?<![^\W_]))"
        return re.search(edge + re.escape(item) + end, text) is not None
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        above, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(above[j - 1] + (c != d), above[j] + 1, row[j - 1] + 1))
    return min(row) <= int(len(item) * edit_rate)
