"""One tiny delivery of files. Its people and numbers are made up for the tests."""

from pathlib import Path

from tollbook.plans.refresh import DeliveryFolders

USAGE_HEADER = "msisdn;usage_event_type_id;usage_event_revenue;usage_event_date_time\n"

FIRST_DELIVERY = {
    "subscribers/subscribers_a.csv": "Cell;Name;City\n27900000001;Ana;Port\n",
    "subscribers/subscribers_b.csv": "Cell;Name;City\n900000002;Bo;Hill\n900000004;Di;Port\n900000005;Ed;Port\n",
    "usage/one.csv": USAGE_HEADER
    + "".join(f"90000000{number};1;30;6/1/2025\n" for number in range(1, 6)),
    "lookup/types.csv": "No;Label\n1;Call\n2;SMS\n",
}


def write_delivery(base_dir: Path, files: dict[str, str]) -> DeliveryFolders:
    """Write ``files`` under ``base_dir``, alongside any existing files, and return the delivery folders."""
    for relative_path, content in files.items():
        (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / relative_path).write_text(content)
    return DeliveryFolders(
        *(str(base_dir / subdir) for subdir in ("subscribers", "usage", "lookup"))
    )
