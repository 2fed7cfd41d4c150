"""Builders for small raw-report tables used by the tests (all values made up for the tests)."""

from __future__ import annotations

from wakeline.sources.reports import RAW_FIELDS, RAW_TABLE_SCHEMA


def raw(ts, mmsi, lat, lon, sog="6.0", cog="45.0", status="Under way using engine", name="TEST", ship_type="Cargo",
        length="100", width="20", mobile_type="Class A", file_name="rx/ais_20211201.csv", callsign="CALL1"):
    values = dict.fromkeys(RAW_FIELDS)
    values.update(
        ts=ts, mobile_type=mobile_type, mmsi=None if mmsi is None else str(mmsi),
        latitude=None if lat is None else str(lat), longitude=None if lon is None else str(lon),
        nav_status=status, sog=None if sog is None else str(sog), cog=None if cog is None else str(cog),
        name=name, ship_type=ship_type, length=length, width=width, callsign=callsign, data_source="AIS",
    )
    return tuple(values[f] for f in RAW_FIELDS) + (file_name,)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_TABLE_SCHEMA)


def hms(day: int, seconds: int) -> str:
    """``dd/12/2021 HH:MM:SS`` for a December day and seconds after midnight."""
    h, rest = divmod(seconds, 3600)
    m, s = divmod(rest, 60)
    return f"{day:02d}/12/2021 {h:02d}:{m:02d}:{s:02d}"
