"""Reference implementations of conversation repair and spelling variants, independent of the operators' algorithms."""

import hashlib
import re
import string
from collections import Counter, defaultdict
from itertools import pairwise, product

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SPEAKERS = ("user", "assistant")


def diagnose_messages(messages):
    """Return (role, text, defect) for each (turn, role, text) message, in turn order."""
    filled = [(turn, role or "", text or "") for turn, role, text in messages]
    seen, diagnosed = set(), []
    for _, role, text in sorted(
        filled,
        key=lambda message: (message[0] is not None, message[0] or 0, *message[1:]),
    ):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        defects = {"blank": not non_whitespace, "duplicate": (role, text) in seen}
        defects["truncated"] = non_whitespace and non_whitespace[-1] not in ".!?"
        diagnosed.append(
            (
                role,
                text,
                next((name for name, applies in defects.items() if applies), None),
            )
        )
        seen.add((role, text))
    return diagnosed


def message_edits(role, text, defect):
    """Return (cost, audit code, resulting messages) for each candidate edit of one message."""
    penalty = 3 * (defect == "truncated")
    keep_or_relabel = [
        (penalty, "K", [(role, text)]),
        *[(3 + penalty, "R", [(speaker, text)]) for speaker in SPEAKERS],
    ]
    return [
        (4, "D", []),
        *([] if defect in ("blank", "duplicate") else keep_or_relabel),
    ]


def choices(messages):
    role_sequences = [[], ["user"], ["assistant"], ["user", "assistant"]]
    insertions = [
        (3 * len(roles), "I" * len(roles), [(role, "") for role in roles])
        for roles in role_sequences
    ]
    return [
        *(
            edits
            for message in diagnose_messages(messages)
            for edits in (insertions, message_edits(*message))
        ),
        insertions,
    ]


def role_initials(messages):
    return "".join(role[:1] or "?" for role, _ in messages)


def repair_by_enumeration(messages):
    """Return the minimum (cost, audit, messages) by enumerating every combination of edits."""
    repairs = []
    for edits in product(*choices(messages)):
        repaired = [message for _, _, emitted in edits for message in emitted]
        if re.fullmatch("(s?(ua)+)?", role_initials(repaired)):
            repairs.append(
                (
                    sum(edit[0] for edit in edits),
                    "".join(edit[1] for edit in edits),
                    repaired,
                )
            )
    return min(repairs)


def repair_by_suffixes(messages):
    """Repair long conversations by dynamic programming, keeping the minimum-cost suffix repair per leading role."""
    best = {"": (0, "", [])}
    for edits in reversed(choices(messages)):
        candidates = defaultdict(list)
        for (cost, audit, emitted), (first_role, suffix) in product(
            edits, best.items()
        ):
            initials = role_initials(emitted) + (first_role or "$")
            if all(a + b in ("su", "ua", "au", "a$") for a, b in pairwise(initials)):
                candidates[initials[0].strip("$")].append(
                    (cost + suffix[0], audit + suffix[1], emitted + suffix[2])
                )
        best = {first_role: min(repairs) for first_role, repairs in candidates.items()}
    return min(repair for first_role, repair in best.items() if first_role != "a")


def repair_report(messages, repair=repair_by_suffixes):
    """Return (gaps, blank, duplicate, truncated, illegal transitions, cost, audit, digest) for one conversation."""
    turns = {turn for turn, _, _ in messages} - {None}
    rows = diagnose_messages(messages)
    defects = Counter(defect for _, _, defect in rows)
    illegal_transitions = sum(
        prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(rows)
    )
    cost, audit, repaired = repair(messages)
    digest = hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in repaired).encode()
    ).hexdigest()
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (
        gaps,
        defects["blank"],
        defects["duplicate"],
        defects["truncated"],
        illegal_transitions,
        cost,
        audit,
        digest,
    )


def tokenize_words(text):
    return re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(ASCII_LOWERCASE_TABLE))


def brute_force_near_words(words):
    def is_one_edit_apart(short, long):
        if len(short) == len(long):
            return sum(a != b for a, b in zip(short, long)) == 1
        return len(long) == len(short) + 1 and any(
            long[:i] + long[i + 1 :] == short for i in range(len(long))
        )

    return {
        word: {
            other
            for other in words
            if is_one_edit_apart(*sorted((word, other), key=len))
        }
        for word in words
    }


def near_by_masks(words):
    neighbours = {word: set() for word in words}
    words_by_mask = defaultdict(set)
    for word in words:
        for position in range(len(word)):
            words_by_mask[word[:position], word[position + 1 :]].add(word)
    for (prefix, suffix), bucket in words_by_mask.items():
        for word in bucket:
            neighbours[word] |= bucket - {word}
            if prefix + suffix in neighbours:
                neighbours[word].add(prefix + suffix)
                neighbours[prefix + suffix].add(word)
    return neighbours


def spelling_variants(
    occurrences, min_length=6, min_count=5, dominance=5, find_neighbours=near_by_masks
):
    """Return (word, preferred form, root, count, neighbour count, preferred form's count) for each eligible word."""
    counts = {
        w: n
        for w, n in Counter(occurrences).items()
        if w and len(w) >= min_length and n >= min_count
    }
    neighbours = find_neighbours(list(counts))
    forms = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        forms[word] = (
            best if best and counts[best] >= dominance * counts[word] else None
        )

    def find_root(word):
        return find_root(forms[word]) if forms[word] else word

    return [
        (
            word,
            forms[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms[word]),
        )
        for word, n in counts.items()
    ]
