"""Expected feature rows, worked out one user at a time from the stored tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, localcontext

import duckdb

from anchorline.config import DEFAULT, Vocabulary, add_months

PEAK = {7, 8, 9, 18, 19, 20}


def number(text: str | None) -> int | None:
    try:
        return int(text) if text is not None and "_" not in text else None
    except ValueError:
        return None


def ratio(top: int, bottom: int, places: int) -> float | None:
    if not bottom:
        return None
    with localcontext(prec=60):
        return float((Decimal(top) / Decimal(bottom)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


class Loyalty:
    """All facts of the programme, by user."""

    def __init__(self, root: str, vocab: Vocabulary = DEFAULT.vocabulary) -> None:
        def rows(table: str, columns: str) -> list[tuple]:
            return duckdb.sql(f"SELECT {columns} FROM read_parquet('{root}/{table}.parquet')").fetchall()

        self.tender = {raw: name for name, spellings in vocab.payment_synonyms for raw in spellings}
        self.registered = {u: t and t.date() for u, t in rows("users", "user_id, registered_at")}
        self.active: dict = defaultdict(list)
        for key, ts in rows("app_activity", "user_key, ts"):
            if ts:
                self.active[number(key and key[9:])].append(ts.date())
        self.purchases: dict = defaultdict(list)
        wanted = "user_key, tx_id, tx_date, ts, business, payment, amount, channel, authorizer"
        for key, tx, day, ts, business, payment, amount, channel, authorizer in rows("tx_headers", wanted):
            if business in vocab.businesses and channel in vocab.channels and authorizer == vocab.authorizer:
                kind = "fuel" if business in vocab.fuel_businesses else "store"
                self.purchases[number(key and key[9:])].append((key, tx, day, ts.hour if ts else 0, kind, payment, amount))
        self.points: dict = defaultdict(list)
        for key, day, amount in rows("points_ledger", "user_key, tx_date, amount"):
            if day:
                self.points[number(key and key[9:])].append((day, amount or 0))
        owners: dict = defaultdict(list)
        for contact, user in rows("contacts", "contact_id, user_id"):
            if contact and number(user) is not None:
                owners[contact.lower()].append(number(user))
        self.mails: dict = defaultdict(list)
        for table, kind in (("email_sent", "Sent"), ("email_opens", "Open")):
            for key, ts, event in rows(table, "subscriber_key, ts, event_type"):
                if event == kind:
                    for user in owners.get((key or "").lower(), []):
                        self.mails[user].append((ts.date(), kind))
        views: dict = defaultdict(list)
        for device, day, name in rows("app_events", "device_id, event_date, event_name"):
            # The gate's underscore stands for any one character.
            at = (name or "").find("visualizacion")
            if day and at >= 0 and name[at + 14 : at + 18] in ("prom", "cupo", "cata") and ("promo" in name or name[at + 14] == "c"):
                views[device].append((day, name))
        self.views: dict = defaultdict(list)
        for user, device in rows("devices", "user_id, device_id"):
            self.views[user].extend(views.get(device, []))

    def features(self, user: int, t0: dt.date, since: dt.date) -> dict:
        """The feature columns of one user from facts before ``t0``; purchases count from ``since``."""
        history = [p for p in self.purchases[user] if since <= p[2] < t0]
        ids: dict = defaultdict(set)
        money: dict = {"fuel": [], "store": []}
        tenders: dict = defaultdict(set)
        days: dict = defaultdict(set)
        for key, tx, day, _, kind, payment, amount in history:
            days[key].add(day)
            tenders[payment] |= {tx} - {None}
            if amount is not None:
                money[kind].append(amount)
            if tx is not None:
                for name in ("tx", f"tx_{kind}", *(f"tx_{m}m" for m in (1, 3, 6) if day > add_months(t0, -m))):
                    ids[name].add(tx)
        gaps = [(b - a).days for d in days.values() for a, b in zip(sorted(d), sorted(d)[1:])]
        named = sum(p[1] is not None for p in history)
        usual = min(tenders, key=lambda t: (-len(tenders[t]), t is None, t or "")) if tenders else None
        seen = [name for day, name in self.views[user] if day < t0]
        mails = [kind for day, kind in self.mails[user] if day < t0]
        return {
            "preferred_payment": self.tender.get(usual, usual),
            "points": sum(amount for day, amount in self.points[user] if day < t0),
            **{name: len(ids[name]) for name in ("tx", "tx_fuel", "tx_store", "tx_1m", "tx_3m", "tx_6m")},
            "spend": sum(money["fuel"]) + sum(money["store"]),
            **{f"spend_{kind}": sum(m) if m else None for kind, m in money.items()},
            **{f"avg_ticket_{kind}": ratio(sum(m), len(m), 0) for kind, m in money.items()},
            "emails_sent": mails.count("Sent"),
            "emails_opened": mails.count("Open"),
            "avg_gap_days": ratio(sum(gaps), len(gaps), 2),
            "weekend_share": ratio(sum(p[2].weekday() >= 5 for p in history), named, 3),
            "peak_share": ratio(sum(p[3] in PEAK for p in history), named, 3),
            "cross_sell": int({p[4] for p in history} == {"fuel", "store"}),
            "saw_catalog": int(any("cata" in name for name in seen)),
            "saw_promo": int(any("promo" in name for name in seen)),
            "saw_coupons": int(any("cup" in name for name in seen)),
        }

    def training_cohort(self, cutoff: dt.date = DEFAULT.training.cutoff) -> list[dict]:
        t = DEFAULT.training
        last = t.registered_to if cutoff == t.cutoff else add_months(cutoff, -3)
        rows = []
        for user, day in self.registered.items():
            if day and t.registered_from <= day <= last:
                first = min((d for d in self.active[user] if d < cutoff), default=None)
                rows.append({"user_id": user, "label": int(first is not None), "t0": first or cutoff})
        return rows

    def training_set(self, cutoff: dt.date = DEFAULT.training.cutoff) -> list[dict]:
        since = DEFAULT.training.history_start
        rows = [{**c, **self.features(c["user_id"], c["t0"], since)} for c in self.training_cohort(cutoff)]
        return [r for r in rows if r["tx"] >= 2]

    def scoring_cohort(self, as_of: dt.date = DEFAULT.scoring.as_of) -> list[dict]:
        since = add_months(as_of, -DEFAULT.scoring.lookback_months)
        return [
            {"user_id": user, "label": 0}
            for user, day in self.registered.items()
            if day and since <= day <= as_of and not any(d <= as_of for d in self.active[user])
        ]

    def scoring_set(self, as_of: dt.date = DEFAULT.scoring.as_of) -> list[dict]:
        since = add_months(as_of, -DEFAULT.scoring.lookback_months)
        rows = [{**c, **self.features(c["user_id"], as_of, since)} for c in self.scoring_cohort(as_of)]
        return [r for r in rows if r["tx"] >= 2]
