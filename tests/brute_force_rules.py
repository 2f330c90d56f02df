"""Brute-force Python restatements of the text rules, used to check the Spark plans."""

import unicodedata

WHITE = set("\t\n\x0b\x0c\r \x85\xa0     　") | {chr(c) for c in range(0x2000, 0x200B)}
ABBREVIATIONS = {"Dr", "Mr", "Mrs", "Ms", "Prof", "St"}


def sentences(text):
    if text is None:
        return []
    out, i, n = [], 0, len(text)
    while i < n:
        if text[i] in WHITE:
            i += 1
            continue
        j = i
        while True:
            if j >= n:
                out.append(text[i:j])
                i = j
                break
            c = text[j]
            if c == "\n":
                out.append(text[i:j])
                i = j + 1
                break
            if c in ".!?":
                if c == "." and any(
                    text[max(0, j - len(a)):j] == a and (j - len(a) == 0 or text[j - len(a) - 1] in WHITE)
                    and j - len(a) >= 0 for a in ABBREVIATIONS
                ):
                    j += 1
                    continue
                k = j
                while k < n and text[k] in ".!?":
                    k += 1
                if k >= n or text[k] in WHITE:
                    out.append(text[i:k])
                    i = k
                    break
                j = k
                continue
            j += 1
    cleaned = []
    for s in out:
        while s and s[-1] in WHITE:
            s = s[:-1]
        if s:
            cleaned.append(s)
    return cleaned


def _alnum(c):
    return unicodedata.category(c)[0] in "LN"


def _letter(c):
    return unicodedata.category(c)[0] == "L"


def tokens(s):
    out, i, n = [], 0, len(s)
    while i < n:
        c = s[i]
        if c in WHITE:
            i += 1
        elif _alnum(c):
            j = i
            while j < n:
                if _alnum(s[j]):
                    j += 1
                elif s[j] in "'’" and j > i and _letter(s[j - 1]) and j + 1 < n and _letter(s[j + 1]):
                    j += 1
                else:
                    break
            out.append(s[i:j])
            i = j
        else:
            out.append(c)
            i += 1
    return out


def norm(word):
    return word.lower().replace("’", "'")


def sentence_class(norms, weights, negators):
    total, hits = 0, 0
    for i, t in enumerate(norms):
        if t in weights:
            hits += 1
            w = weights[t]
            if any(p in negators for p in norms[max(0, i - 3):i]):
                w = -w
            total += w
    return max(0, min(4, 2 + total)), hits
