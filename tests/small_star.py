"""Row builders for star schemas small enough to verify by hand."""

from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import to_hex, uid, write_tables

ADA, BO, CY = uid(1), uid(2), uid(3)
EASY, HARD, LONG = uid(11), uid(12), uid(13)


def jan(day, hour=0):
    return datetime(2024, 1, day, hour)


def make_find(number, day, hunter=ADA, treasure=EASY, received=jan(20)):
    """Build a find log row for a one-minute hunt that ends at noon."""
    timestamps = {
        "log_time": jan(day, 12),
        "session_start": jan(day, 12) - timedelta(minutes=1),
    }
    ids = {"id": uid(number), "hunter_id": hunter, "treasure_id": treasure}
    return {**ids, **timestamps, "log_type": 2, "received_at": received}


def make_user(user_id, day, street="Elm"):
    return {"id": user_id, "street": street, "extracted_at": jan(day)}


def make_rep(rep_id, day, office):
    return {"sales_rep_id": rep_id, "office": office, "extracted_at": jan(day)}


def order(order_id, day, entered, rep_id=7, amount=5):
    values = {
        "order_date": jan(day).date(),
        "sales_rep_id": rep_id,
        "amount": Decimal(amount),
    }
    return {"order_id": order_id, **values, "entered_at": jan(entered)}


def log_id(number):
    return to_hex(uid(number))


def write_hunts(data_dir, users, finds, owners=(None, None, None)):
    """Write source tables with three treasures: type 1, type 46, and one with too many stages."""
    treasures = [EASY, HARD, LONG]
    return write_tables(
        data_dir,
        user_table=users,
        treasure=[
            {"id": t, "difficulty": int(t == HARD), "terrain": 0, "owner_id": owner}
            for t, owner in zip(treasures, owners)
        ],
        treasure_stages=[
            {"treasure_id": t, "stages_id": b"s"} for t in treasures + [LONG] * 3
        ],
        stage=[{"id": b"s", "visibility": 0}],
        treasure_log=finds,
    )
