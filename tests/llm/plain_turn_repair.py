"""The best repair of a conversation by a plain search over all edits."""

from functools import cache

FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(turns):
    """Cost and letters of the best repair of ``(role, fault)`` pairs, from the end backwards."""

    @cache
    def best(place, last, inserted):
        found = [(0, "")] if place == len(turns) and last in ("", "a") else []
        if inserted < 2:
            found += [(5, "I", place, f, inserted + 1) for f in FOLLOWERS[last] if f != "s"]
        if place < len(turns):
            role, fault = turns[place]
            found.append((2, "D", place + 1, last, 0))
            if fault not in ("blank", "duplicate"):
                cost = 5 if fault == "truncated" else 0
                found += [(cost, "K", place + 1, f, 0) for f in FOLLOWERS[last] if f == role[:1]]
                found += [(cost + 1, "R", place + 1, f, 0) for f in FOLLOWERS[last] if f != "s"]
        ends = []
        for cost, letter, *rest in found:
            after = best(*rest) if rest else (0, "")
            if after is not None:
                ends.append((cost + after[0], letter + after[1]))
        return min(ends, default=None)

    return best(0, "", 0)
