"""Brute-force reference implementations of the recommenders and the chunker, using dense matrices and Python lists."""

import hashlib
import itertools
import math
from collections import Counter

import numpy as np
import regex

from tests.support import read_rows, run_named_sql

COUNT_COLUMNS = ("episode_count", "season_count")


def words(text: str) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}_]{2,}", text.lower())


def holdout_hash_fraction(title_id: int) -> float:
    return int(hashlib.md5(f"42:{title_id}".encode()).hexdigest()[:8], 16) / 2**32


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def rank_top_k(ids: list, scores, k: int, excluded_ids=()) -> list[tuple]:
    """Return the top ``k`` ``(id, score)`` pairs, breaking ties by lowest id."""
    scored = [
        (item_id, float(score))
        for item_id, score in zip(ids, scores)
        if item_id not in excluded_ids
    ]
    return sorted(scored, key=lambda pair: (-pair[1], pair[0]))[:k]


class BruteForceRecommender:
    """Reference recommender that compares each query with every training row."""

    def __init__(self, rows: list[dict], stop_words: set[str]):
        self.rows = {row["id"]: row for row in sorted(rows, key=lambda row: row["id"])}
        self.ids = list(self.rows)
        self.df = Counter(
            term
            for row in rows
            for term in set(words(row["feature_text"])) - stop_words
        )
        self.idf = {
            term: math.log((1 + len(rows)) / (1 + doc_freq)) + 1
            for term, doc_freq in self.df.items()
        }
        self.column = {term: index for index, term in enumerate(self.df)}
        numeric_columns = {
            name: [row[name] for row in rows]
            for name in COUNT_COLUMNS
            if rows and rows[0]["show_type"] == "series"
        }
        self.scaling = {
            name: (np.mean(values), np.std(values) or 1)
            for name, values in numeric_columns.items()
        }
        shape = (len(rows), len(self.df) + len(self.scaling))
        self.matrix = np.array(
            [self.vector(row) for row in self.rows.values()]
        ).reshape(shape)
        self.units = l2_normalize(self.matrix)
        self.cosines = self.units @ self.units.T

    def text_vector(self, text: str) -> np.ndarray:
        vector = np.zeros(len(self.df))
        for term in words(text):
            if term in self.column:
                vector[self.column[term]] += self.idf[term]
        return l2_normalize(vector)

    def vector(self, row: dict) -> np.ndarray:
        z_scores = [
            0 if row[name] is None else (row[name] - mean) / std
            for name, (mean, std) in self.scaling.items()
        ]
        return np.concatenate([self.text_vector(row["feature_text"]), z_scores])

    def seed(self, title: str | None) -> int | None:
        matching_ids = (
            item_id
            for item_id, row in self.rows.items()
            if title is not None and row["title"].lower() == title.lower()
        )
        return min(matching_ids, default=None)

    def nearest(
        self, row: dict, k: int = 9, metric: str = "cosine", excluded_ids=()
    ) -> list[tuple]:
        """Return the ``k`` nearest neighbors as ``(id, similarity)`` for cosine, otherwise ``(id, distance)``."""
        vector = self.vector(row)
        if metric == "cosine":
            return rank_top_k(
                self.ids, (self.units @ l2_normalize(vector)).round(9), k, excluded_ids
            )
        norm_order = 1 if metric == "manhattan" else 2
        distances = np.round(
            [
                np.linalg.norm(item_vector - vector, norm_order)
                for item_vector in self.matrix
            ],
            6,
        )
        return [
            (item_id, abs(score))
            for item_id, score in rank_top_k(self.ids, -distances, k, excluded_ids)
        ]

    def lists(self, k: int = 9, metric: str = "cosine") -> dict[int, list[tuple]]:
        return {
            item_id: self.nearest(row, k, metric, {item_id})
            for item_id, row in self.rows.items()
        }

    def with_feedback(self, request: dict, k: int) -> list[tuple]:
        seed_id = self.seed(request["title"])
        shown_ids = {
            item_id
            for item_id, row in self.rows.items()
            if row["title"] in (request["shown_titles"] or [])
        }
        feedback_scores = self.matrix[:, : len(self.df)] @ self.text_vector(
            request["feedback"]
        )
        return rank_top_k(
            self.ids,
            ((self.cosines[self.ids.index(seed_id)] + feedback_scores) / 2).round(9),
            k,
            shown_ids | {seed_id},
        )

    def quality(
        self, query: dict, ranking: list[tuple]
    ) -> tuple[list[int], float, float | None]:
        """Return a ranking's hit flags, average precision and mean pairwise cosine similarity."""
        hits = [
            int(bool(set(query["genre_ids"]) & set(self.rows[item_id]["genre_ids"])))
            for item_id, _ in ranking
        ]
        precisions = [
            sum(hits[:rank]) / rank for rank, hit in enumerate(hits, 1) if hit
        ]
        similarities = [
            self.cosines[pair]
            for pair in itertools.combinations(
                [self.ids.index(item_id) for item_id, _ in ranking], 2
            )
        ]
        return hits, _mean(precisions), _mean(similarities) if similarities else None

    def metrics(
        self, rankings: dict[int, list[tuple]], queries: dict[int, dict] | None = None
    ) -> tuple[float, ...]:
        query_metrics = [
            self.quality((queries or self.rows)[query_id], ranking)
            for query_id, ranking in rankings.items()
        ]
        covered_ids = {
            item_id for ranking in rankings.values() for item_id, _ in ranking
        }
        intra_list_similarities = [
            similarity for _, _, similarity in query_metrics if similarity is not None
        ]
        return (
            _mean([precision for _, precision, _ in query_metrics]),
            len(covered_ids) / max(len(self.ids), 1),
            _mean(intra_list_similarities),
        )


def _mean(values: list) -> float:
    return float(np.mean(values)) if values else 0.0


def stop_words(tables_dir: str) -> set[str]:
    return {row["word"] for row in read_rows(tables_dir, "stop_words")}


def fit_recommender(
    tables_dir: str, show_type: str, holdout_fraction: float = 0.0
) -> BruteForceRecommender:
    rows = [
        row
        for row in run_named_sql(tables_dir, "training_rows")
        if row["show_type"] == show_type
    ]
    return BruteForceRecommender(
        [row for row in rows if holdout_hash_fraction(row["id"]) >= holdout_fraction],
        stop_words(tables_dir),
    )


def split_into_chunks(
    text: str, chunk_size: int = 350, overlap: int = 75, separators=("\n\n", "\n", " ")
) -> list[str]:
    separator = next((candidate for candidate in separators if candidate in text), None)
    split_offsets = (
        [match.start() for match in regex.finditer(separator, text)]
        if separator
        else list(range(len(text)))
    )
    chunks, pending = [], []
    for start, end in itertools.pairwise([0, *split_offsets, len(text)]):
        segment = text[start:end]
        if separator and len(segment) >= chunk_size:
            chunks += [
                "".join(pending),
                *split_into_chunks(
                    segment,
                    chunk_size,
                    overlap,
                    separators[separators.index(separator) + 1 :],
                ),
            ]
            pending = []
            continue
        if len("".join(pending) + segment) > chunk_size:
            chunks.append("".join(pending))
            suffixes = (pending[n_dropped:] for n_dropped in range(len(pending) + 1))
            pending = next(
                suffix
                for suffix in suffixes
                if len("".join(suffix)) <= min(overlap, chunk_size - len(segment))
            )
        pending.append(segment)
    return [chunk.strip() for chunk in [*chunks, "".join(pending)] if chunk.strip()]


def build_chunk_rows(content_rows: list[dict]) -> list[dict]:
    return [
        {
            "chunk_id": f"{row['content_id']}_{index}",
            "content_id": row["content_id"],
            "content_type": row["content_type"],
            "title": row["title"],
            "chunk_index": index,
            "chunk_text": chunk,
        }
        for row in content_rows
        for index, chunk in enumerate(
            split_into_chunks((row["overview"] or "").replace("\xa0", " "))
        )
    ]


def get_valid_unit_vectors(
    rows: list[dict], key_column: str, vector_column: str
) -> dict:
    """Return L2-normalized vectors by key, keeping only nonzero vectors with 768 finite values."""
    vectors = {
        row[key_column]: np.array(row[vector_column], float)
        for row in rows
        if row[vector_column] and len(row[vector_column]) == 768
    }
    return {
        key: l2_normalize(vector)
        for key, vector in vectors.items()
        if np.isfinite(vector).all() and vector.any()
    }


def find_nearest_neighbors(query_vectors: dict, item_vectors: dict, k: int) -> dict:
    matrix = np.array(list(item_vectors.values())).reshape(-1, 768)
    return {
        query_id: rank_top_k(list(item_vectors), (matrix @ vector).round(9), k)
        for query_id, vector in query_vectors.items()
    }


def flatten_rankings(rankings: dict) -> list[tuple]:
    """Flatten per-query rankings into ``(query_id, rank, item_id, score)`` rows."""
    return [
        (query_id, rank, *hit)
        for query_id, ranking in rankings.items()
        for rank, hit in enumerate(ranking, 1)
    ]


def tie_aware_recall(actual_rows: list[tuple], exact_rankings: dict) -> float:
    """Return the fraction of rows that score at least as high as the last item in their query's exact ranking.

    ``actual_rows`` must be sorted and in ``flatten_rankings`` format. Each ranking must be the same length as
    the exact one and contain no duplicate items.
    """
    assert [row[:2] for row in actual_rows] == sorted(
        row[:2] for row in flatten_rankings(exact_rankings)
    )
    assert len({(query_id, item_id) for query_id, _, item_id, _ in actual_rows}) == len(
        actual_rows
    )
    return float(
        np.mean(
            [
                score >= exact_rankings[query_id][-1][1] - 1e-6
                for query_id, _, _, score in actual_rows
            ]
        )
    )
