"""A stand-in key-value client made up for the tests: it appends commands to a file, and plays them back."""

from __future__ import annotations

import json
import os
import time
import uuid


class FileBackedStore:
    def __init__(self, folder: str):
        self.path = os.path.join(folder, f"{time.time_ns():020d}-{uuid.uuid4().hex}.jsonl")

    def pipeline(self):
        return self

    def _add(self, *command):
        with open(self.path, "a") as f:
            f.write(json.dumps(command) + "\n")

    def hset(self, key, mapping):
        self._add("hset", key, mapping)

    def expire(self, key, seconds):
        self._add("expire", key, seconds)

    def expireat(self, key, when):
        self._add("expireat", key, when)

    def execute(self):
        return None


def replay(folder: str) -> tuple[dict[str, dict[str, str]], dict[str, int]]:
    """The store's hashes and their expiry after all commands."""
    store: dict[str, dict[str, str]] = {}
    ttl: dict[str, int] = {}
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name)) as f:
            for line in f:
                op, key, arg = json.loads(line)
                if op == "hset":
                    store.setdefault(key, {}).update(arg)
                else:
                    ttl[key] = arg
    return store, ttl
