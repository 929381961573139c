"""Column roles, model names and recommendation settings."""

from __future__ import annotations

from dataclasses import dataclass, replace

# Raw catalog columns, in table order.
CATALOG_COLUMNS = [
    "track_id", "track_name", "track_artist", "track_popularity", "track_album_id",
    "track_album_name", "track_album_release_date", "playlist_name", "playlist_id",
    "playlist_genre", "playlist_subgenre", "lyrics", "language",
    "danceability", "energy", "loudness", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo", "key", "mode",
]

# The 11 audio features, in the order used by every audio vector.
AUDIO_COLUMNS = [
    "danceability", "energy", "loudness", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo", "key", "mode",
]

# Similarity models, in tournament tie-break order.
MODELS = [
    "SBERT_COSINE", "TFIDF_COSINE", "W2V_COSINE", "BOW_COSINE", "JACCARD",
    "SBERT_EUCLIDEAN",
]

# Accepted spellings of each model name (case-insensitive).
MODEL_ALIASES = {
    "TFIDF": "TFIDF_COSINE", "TFIDF_COSINE": "TFIDF_COSINE",
    "BOW": "BOW_COSINE", "BOW_COSINE": "BOW_COSINE",
    "W2V": "W2V_COSINE", "W2V_COSINE": "W2V_COSINE",
    "SBERT": "SBERT_COSINE", "SBERT_COSINE": "SBERT_COSINE",
    "SBERT_EUCLIDEAN": "SBERT_EUCLIDEAN", "JACCARD": "JACCARD",
}

SEED_SEPARATOR = " — "  # spaced em dash between title and artist in a seed label
PROMPT_ENCODER = "text-enc-a"  # encodes both prompts and lyrics
EMBEDDING_DIM = 64      # length of a valid lyric sentence vector
WORD_VECTOR_DIM = 100   # learned word-vector size


def canonical_model(name: str) -> str:
    key = name.strip().upper()
    if key not in MODEL_ALIASES:
        raise ValueError(f"unknown model type: {name!r}")
    return MODEL_ALIASES[key]


@dataclass(frozen=True)
class RecConfig:
    """Settings of one recommendation run.

    ``genre_bonus`` grows with K when ``adaptive_genre_bonus`` is on:
    bonus = genre_bonus * (1 + 0.05 * max(K - 5, 0)).
    """

    model_type: str = "SBERT_COSINE"
    alpha: float = 0.8
    auto_alpha: bool = False
    genre_bonus: float = 0.02
    genre_penalty: float = 0.03
    adaptive_genre_bonus: bool = True
    use_subgenre: bool = False
    out_of_genre_ratio: float = 0.30
    max_per_artist: int = 2
    cluster_bonus: float = 0.02
    use_clusters: bool = True
    assoc_bonus: float = 0.05
    use_assoc: bool = False
    filter_outliers: bool = False
    top_n_candidates: int = 200
    k: int = 10

    def with_(self, **changes) -> "RecConfig":
        return replace(self, **changes)

    @property
    def effective_genre_bonus(self) -> float:
        if not self.adaptive_genre_bonus:
            return self.genre_bonus
        return self.genre_bonus * (1 + 0.05 * max(self.k - 5, 0))

    @property
    def out_of_genre_quota(self) -> int:
        import math
        return int(math.floor(self.k * self.out_of_genre_ratio))


# Settings of a tournament entry: auto alpha, association on, outliers filtered.
TOURNAMENT_CONFIG = RecConfig(auto_alpha=True, use_assoc=True, filter_outliers=True)

# Settings of a free-text request: text only, no clusters or association.
PROMPT_CONFIG = RecConfig(alpha=1.0, cluster_bonus=0.0, use_clusters=False,
                          assoc_bonus=0.0, use_assoc=False, filter_outliers=True)
