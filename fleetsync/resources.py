"""The five built-in fleet resources, in refresh order."""

from __future__ import annotations

from .spec import QUOTED_DOUBLE, QUOTED_INT, ResourceSpec, build_spec, camel_case


def _numbered(prefix: str, n: int, typ: str) -> str:
    return ", ".join(f"{prefix}_{i} {typ}" for i in range(1, n + 1))


VEHICLES = build_spec(
    "vehicles",
    ", ".join(
        [
            _numbered("address_line", 3, "string"),
            "asset_subtype string, asset_type string, assigned_status string",
            _numbered("aux_data", 14, "string"),
            _numbered("aux_date", 4, "timestamp"),
            "cap_cost double, cell_phone string, city string",
            _numbered("client_data", 7, "string"),
            "client_vehicle_number string, curb_weight bigint, delivery_date timestamp,"
            " division string, driveline string, driver_class string, email string,"
            " engine_type string, exec_ string, first_name string, fuel_capacity double,"
            " fuel_measure_type string, fuel_type string, fuel_type_code string,"
            " fuel_type_description string, gvwr bigint, lessor_vehicle_number string,"
            " home_phone string, hour_meter bigint, hour_meter_date timestamp,"
            " last_change_date timestamp, last_change_record_id bigint, last_name string,"
            " lease_end_date timestamp, lease_start_date timestamp, lease_term bigint,"
            " lessee_code string, license_plate string, make_client string, make_vin string,"
            " model_client string, model_vin string, model_year bigint, months_billed bigint,"
            " months_in_service bigint, odometer bigint, odometer_date timestamp,"
            " on_road_date timestamp, order_type string, out_of_service_date timestamp,"
            " plate_type string, prefix string, registered_vehicle_weight bigint,"
            " remaining_book_value double, renewal_date timestamp, sale_odometer bigint,"
            " series string, sold_amount double, sold_date timestamp, state_province string,"
            " status string, status_code bigint, tag_state_province string,"
            " telematics_device_id string, telematics_device_model string,"
            " telematics_device_vendor string, title_location_description string,"
            " title_owner_lessor string, vendor string, vin string, work_phone string,"
            " work_phone_extension string, zip_postal_code string",
        ]
    ),
    # Quoted, zero-padded integers and a quoted cost arrive as text.
    kinds={
        "curb_weight": QUOTED_INT,
        "lease_term": QUOTED_INT,
        "model_year": QUOTED_INT,
        "odometer": QUOTED_INT,
        "registered_vehicle_weight": QUOTED_INT,
        "cap_cost": QUOTED_DOUBLE,
    },
    watermark="last_change_date",
    status_filter=True,
)

MAINTENANCE_PURCHASE_ORDERS = build_spec(
    "maintenance_purchase_orders",
    ", ".join(
        [
            "ata_code string, ata_description string",
            _numbered("aux_data", 14, "string"),
            _numbered("aux_date", 4, "timestamp"),
            "bill_paid_date timestamp, cause string",
            _numbered("client_data", 7, "string"),
            "client_vehicle_number string, complaint string, cost double,"
            " customer_po_number string, division string, driver_class string, exec_ string,"
            " first_name string, lessor_vehicle_number string, hour_meter bigint,"
            " invoice_date timestamp, invoice_number string, last_change_date timestamp,"
            " last_change_record_id bigint, last_name string, lessee_code string,"
            " odometer bigint, po_date timestamp, po_details_id bigint, po_line_number bigint,"
            " po_number bigint, po_total_line_cost double, prefix string, quantity double,"
            " repair_date timestamp, type_ string",
            _numbered("vendor_address_line", 2, "string"),
            "vendor_city string, vendor_id string, vendor_name string,"
            " vendor_state_province string, vendor_type string, vendor_zip_postal_code string,"
            " vin string",
        ]
    ),
    watermark="last_change_date",
)

# Contact keys carry a "contact" prefix except for these columns.
CONTACT_UNPREFIXED = (
    "city",
    "country",
    "county",
    "language_preference",
    "last_change_date",
    "last_change_record_id",
    "state_province",
    "supervisor_email",
    "zip_postal_code",
)


def _contact_key(name: str) -> str:
    if name in CONTACT_UNPREFIXED:
        return camel_case(name)
    key = camel_case(name)
    return "contact" + key[:1].upper() + key[1:]


CONTACTS = build_spec(
    "contacts",
    ", ".join(
        [
            "activation_date timestamp",
            _numbered("address", 3, "string"),
            _numbered("aux_data", 14, "string"),
            _numbered("aux_date", 4, "timestamp"),
            "cell_accepts_text boolean, cell_phone string, city string, country string,"
            " county string",
            _numbered("data", 7, "string"),
            "deactivation_date timestamp, email string, employee_id string, first_name string,"
            " hire_date timestamp, home_phone string, language_preference string,"
            " last_change_date timestamp, last_change_record_id bigint, last_name string,"
            " middle_name string, state_province string, status string,"
            " supervisor_email string, termination_date timestamp, work_phone string,"
            " work_phone_extension string, zip_postal_code string",
        ]
    ),
    key_rule=_contact_key,
    watermark="last_change_date",
    has_lessee=False,
)

ODOMETER = build_spec(
    "odometer",
    "client_vehicle_number string, division string, lessor_vehicle_number string,"
    " icn_no bigint, last_change_date timestamp, last_change_record_id bigint,"
    " lessee_code string, odometer bigint, odometer_date timestamp,"
    " odometer_history_id bigint, odometer_quality string, odometer_source string,"
    " prefix string, vehicle_id bigint, vin string",
)

ENGINE_HOURS = build_spec(
    "engine_hours",
    "client_vehicle_number string, division string, lessor_vehicle_number string,"
    " hour_meter bigint, hour_meter_date timestamp, hour_meter_history_id bigint,"
    " hour_meter_source string, icn_no bigint, last_change_date timestamp,"
    " last_change_record_id bigint, lessee_code string, prefix string, vehicle_id bigint,"
    " vin string",
    # The feed spells these keys with a lower-case "m"; the history id keeps "M".
    keys={
        "hour_meter": "hourmeter",
        "hour_meter_date": "hourmeterDate",
        "hour_meter_source": "hourmeterSource",
        "hour_meter_history_id": "hourMeterHistoryId",
    },
)

RESOURCES: dict[str, ResourceSpec] = {
    s.name: s for s in (VEHICLES, MAINTENANCE_PURCHASE_ORDERS, CONTACTS, ODOMETER, ENGINE_HOURS)
}


def get_spec(name: str) -> ResourceSpec:
    try:
        return RESOURCES[name]
    except KeyError:
        raise ValueError(f"unknown resource {name!r}; expected one of {sorted(RESOURCES)}") from None
