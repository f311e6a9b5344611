"""Simple, unoptimized reference implementations shared by several tests."""

import re
from collections import defaultdict


def words_of(text):
    return re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")


def lowest_reachable(edges):
    neighbours, root_by_node = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(neighbours):
        frontier = [root]
        while frontier:
            node = frontier.pop()
            if node not in root_by_node:
                root_by_node[node] = root
                frontier += neighbours[node]
    return root_by_node
