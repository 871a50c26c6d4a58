"""Small, fully synthetic input tables with edge-case values for tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lossrun.sources.tables import SCHEMAS

NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
# Codes that differ only in case, whitespace or Unicode form, and two that UTF-16 would misorder.
EDGE_CASE_CODES = [None, "", "a", "A", "A ", "é", "é", "Ａ", "\U0001f697", "'A'"]
FLEET = 1000
NEW_YEAR = dt.datetime(2024, 1, 1)

# Raw extract lines, deliberately malformed for the tests.
POLICY_LINES = [
    "id_pol,claim_nb,exposure,area,veh_power,veh_age,driv_age,bonus_malus,b,g,density,region_code",
    "1,1,0.5,A,5,3,40,50,B1,Diesel,100,R1",
    " 1 , 2.9 ,.5, a ,-7.9,7.,1E1,+5e-1,'B1',\"Gas\", 1d ,R1 ",
    "002,abc,0,,3000000000,NaN,Infinity,1e999,,,0x10,",
    "3,-0.5,-1,A,2147483647,1 1,--1,.,B,G,1e,R",
    "4,1,,A,5,٣,40\t,5_0,B,G,1f,R\r",
    "999999999999999999,3,2,A,5,3,40,50,B,G,100,R",
    "1000000000000000000,1,1,A,5,3,40,50,B,G,100,R",
    "+5,1,1,A,5,3,40,50,B,G,100,R",
    "6\n,1,1,A,5,3,40,50,B,G,100,R",
    "7;1;1;A;5;3;40;50;B;G;100;R",
    "8,1,1,A,5,3,40,50,B,G,100,R,",
    "9,1,1,A,5,3,40,50,B,G,100",
    "   ",
    "",
]
CLAIM_LINES = [
    "id_pol,claim_amount",
    "1,10",
    "1,10",
    " 01 , -2.5",
    "1,?",
    "2,7",
    "77,1",
    "3",
    "4,",
]


def write_table(
    data_dir: Path, name: str, rows: Sequence[Mapping], part: str | None = None
) -> None:
    """Write an input table as one Parquet file, or add a file named ``part`` to its directory."""
    path = data_dir / f"{name}.parquet"
    if part is not None:
        path.mkdir(exist_ok=True)
        path /= f"{part}.parquet"
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all input tables, leaving those missing from ``tables`` empty."""
    for name in SCHEMAS:
        write_table(data_dir, name, tables.get(name, []))
    return str(data_dir)


def generate_edge_case_tables(
    n_policies: int = 240, seed: int = 7
) -> dict[str, list[dict]]:
    """Generate tables with nulls, non-finite values, ties, duplicates, orphans and one hot key."""
    gen = _TableGenerator(n_policies, seed)
    lines = [("policy", line) for line in POLICY_LINES] + [
        ("claim", line) for line in CLAIM_LINES
    ]
    return {
        "policies": [gen.policy(id_pol) for id_pol in gen.ids],
        "claim_amounts": gen.with_repeats([gen.claim() for _ in range(n_policies * 2)]),
        "extract_lines": [
            {
                "line_id": line_id,
                "file_name": f"{feed}.csv",
                "feed": feed,
                "raw_line": line,
            }
            for line_id, (feed, line) in enumerate(lines)
        ],
        "policy_changes": gen.with_repeats([gen.change(i) for i in range(n_policies)]),
        "claim_filings": gen.with_repeats([gen.filing(i) for i in range(n_policies)]),
        "fraud_reviews": [gen.review(i) for i in range(5, n_policies + 5)],
        "model_scores": gen.with_repeats([gen.score(i) for i in range(n_policies * 4)]),
        "tariff_predictions": gen.with_repeats(
            [gen.tariff(id_pol + 21) for id_pol in gen.ids]
        ),
        "reserve_estimates": [gen.reserve(id_pol + 21) for id_pol in gen.ids],
        "quote_requests": gen.with_repeats([gen.quote(i) for i in range(n_policies)]),
        "model_trees": [gen.tree(i) for i in range(16)],
    }


def generate_planted_signal_tables(
    n_policies: int = 2000, seed: int = 11
) -> dict[str, list[dict]]:
    """Generate edge-case tables where a high bonus-malus raises frequency, severity and fraud."""
    gen = _TableGenerator(n_policies, seed)
    tables = {
        name: []
        for name in ("policies", "claim_amounts", "claim_filings", "fraud_reviews")
    }
    for id_pol in gen.ids:
        policy = gen.policy(id_pol)
        is_high_risk = policy["bonus_malus"] == 125
        label = int(gen.random.random() < (0.8 if is_high_risk else 0.1))
        policy["claim_nb"] = gen.mostly(label, [None, -1], 0.02)
        amount = gen.mostly(
            gen.random.lognormvariate(6 + 2 * is_high_risk, 0.3), NON_FINITE_VALUES
        )
        tables["policies"].append(policy)
        tables["claim_amounts"] += [{"id_pol": id_pol, "claim_amount": amount}] * label
        tables["claim_filings"].append(dict(gen.filing(id_pol), id_pol=id_pol))
        tables["fraud_reviews"].append(
            {"filing_id": id_pol, "is_fraud": gen.mostly(label, [9])}
        )
    return tables


class _TableGenerator:
    def __init__(self, n_policies: int, seed: int) -> None:
        self.random = random.Random(seed)
        self.ids = self.random.sample(
            range(FLEET, FLEET + 3 * n_policies, 3), n_policies
        )

    def mostly(
        self, default: object, edge_cases: Sequence, edge_case_rate: float = 0.12
    ) -> object:
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(with_duplicates, len(with_duplicates))

    def moment(self) -> dt.datetime:
        return NEW_YEAR + dt.timedelta(
            days=self.random.choice([0, 30, 31, 59.99999, 60, 150])
        )

    def policy_number(self) -> int:
        return self.mostly(
            self.random.choice(self.ids), [FLEET, FLEET, FLEET, 1, 2], 0.5
        )

    def amount(self) -> float | None:
        value = round(self.random.lognormvariate(7, 1)) / 4
        return self.mostly(
            value, [*NON_FINITE_VALUES, 0.0, -0.5, -300.0, 1204.0, 1204.0, 1204.0], 0.3
        )

    def probability(self) -> float | None:
        edge_cases = [*NON_FINITE_VALUES, -0.01, 1.01, 0.0, 0.1, 0.4, 0.5, 1.0]
        return self.mostly(round(self.random.random(), 2), edge_cases, 0.2)

    def rating(self) -> dict:
        randint = self.random.randint
        return {
            "exposure": self.mostly(
                randint(1, 8) / 8, [*NON_FINITE_VALUES, 0.0, -0.1, 1.5]
            ),
            "veh_age": self.mostly(float(randint(0, 9)), [*NON_FINITE_VALUES, 31.0]),
            "driv_age": self.mostly(
                float(randint(18, 80)), [*NON_FINITE_VALUES, -1, 17, 25, 70, 100, 200]
            ),
            "bonus_malus": self.mostly(
                self.random.choice([50, 50, 72, 100, 125]), NON_FINITE_VALUES
            ),
            "density": self.mostly(
                2.0 ** randint(0, 14), [*NON_FINITE_VALUES, -2, -1, -0.5, 0, 500]
            ),
            "veh_brand": self.mostly(f"B{randint(1, 9)}", EDGE_CASE_CODES),
            "veh_gas": self.mostly(f"G{randint(1, 2)}", EDGE_CASE_CODES),
            "area": self.mostly(f"U{randint(1, 3)}", EDGE_CASE_CODES),
            "region_code": self.mostly(f"R{randint(1, 3)}", EDGE_CASE_CODES),
            "veh_power": self.mostly(randint(8, 11), [None, -1, 100]),
        }

    def claim_count(self) -> int | None:
        return self.mostly(self.random.choice([0, 0, 1]), [None, -1, 2, 3], 0.25)

    def policy(self, id_pol: int) -> dict:
        start = self.mostly(self.moment().date(), [None])
        return dict(
            self.rating(), id_pol=id_pol, claim_nb=self.claim_count(), start_date=start
        )

    def claim(self) -> dict:
        return {
            "id_pol": self.mostly(self.policy_number(), [None]),
            "claim_amount": self.amount(),
        }

    def change(self, change_id: int) -> dict:
        operation = self.mostly(
            "upsert", ["delete", "delete", "UPSERT", "hold", None], 0.4
        )
        values = (
            {}
            if operation == "delete"
            else dict(self.rating(), claim_nb=self.claim_count())
        )
        metadata = {"change_id": change_id, "changed_at": self.moment()}
        return dict(
            values, **metadata, id_pol=self.policy_number(), change_kind=operation
        )

    def filing(self, filing_id: int) -> dict:
        filed_at = self.mostly(self.moment(), [None])
        return dict(
            self.claim(),
            filing_id=filing_id,
            filed_at=filed_at,
            received_at=self.moment(),
        )

    def review(self, filing_id: int) -> dict:
        is_fraud = self.mostly(int(self.random.random() < 0.1), [None, 9])
        return {
            "filing_id": filing_id,
            "fraud_prob": self.probability(),
            "is_fraud": is_fraud,
        }

    def score(self, score_id: int) -> dict:
        model = self.mostly(
            "main", ["Main", "backward", "constant", "claimless", "rare"], 0.6
        )
        probability = 0.25 if model == "constant" else self.probability()
        risk = probability if probability is not None and 0 <= probability <= 1 else 0.5
        risk = {"backward": 0.9 - 0.8 * risk, "claimless": 0}.get(
            model, 0.05 + 0.8 * risk**2
        )
        holdout = self.random.choice(
            ["test"] if model == "rare" else ["calibration", "test"]
        )
        return {
            "score_id": score_id,
            "id_pol": self.policy_number(),
            "model_name": model,
            "scored_at": self.moment(),
            "received_at": self.moment(),
            "holdout": self.mostly(holdout, [None, "TEST"]),
            "y_prob": probability,
            "y_true": self.mostly(int(self.random.random() < risk), [None, -1, 2]),
            "exposure": self.rating()["exposure"],
        }

    def tariff(self, id_pol: int) -> dict:
        frequencies = {
            name: self.probability() for name in ("freq_glm", "freq_boosted")
        }
        return dict(
            frequencies, id_pol=id_pol, sev_glm=self.amount(), sev_boosted=self.amount()
        )

    def reserve(self, id_pol: int) -> dict:
        return {
            "id_pol": id_pol,
            "p50": self.amount(),
            "p75": self.amount(),
            "p95": self.amount(),
        }

    def quote(self, quote_id: int) -> dict:
        rating_factors = self.rating()
        rating_factors["area"] = self.mostly(rating_factors["area"], ["nowhere"])
        return dict(rating_factors, quote_id=quote_id, requested_at=self.moment())

    def tree(self, tree_id: int) -> dict:
        candidates = [
            {"feature": "exposure", "threshold": 0.0},
            {"feature": "exposure", "threshold": 0.5},
            {"feature": "driv_age", "threshold": 25.0},
            {"feature": "density", "threshold": 500.0},
            {"feature": "veh_age", "threshold": None, "categories": ["1.0"]},
            {"feature": "veh_brand", "categories": ["B1", "B2", "", None]},
            {"feature": "area", "categories": ["U1", "A", "é"]},
            {"feature": "veh_gas", "threshold": 1.0},
            {"feature": "veh_power", "categories": ["9", "10", "08"]},
            {"feature": "colour", "threshold": 0.0},
        ]
        splits = self.random.choices(candidates, k=tree_id % 6)
        leaves = range(2 ** len(splits))
        return {
            "tree_id": tree_id,
            "model_name": "claim" if tree_id % 4 else "severity",
            "splits": splits,
            "leaf_values": [self.random.randint(-40, 56) / 64 for _ in leaves],
            "leaf_weights": [self.random.randint(1, 50) for _ in leaves],
        }
