"""A hand-written synthetic release in which each row exercises one rule."""

from collections.abc import Mapping
from pathlib import Path

FILES = {
    "Collisions.csv": """\
collision_index,collision_year,collision_ref_no,latitude,longitude,police_force,collision_severity,\
number_of_vehicles,number_of_casualties,speed_limit,light_conditions,weather_conditions,urban_or_rural_area,\
day_of_week,road_type
C01,2020,R01,51.5,-0.1,1,3,2,2,30,1,1,1,2,6
C02,2021,R02,49.8,1.8,99,2,1,1,-1,4,2,2,3,6
C03,2021,R03,48.0,2.3,1,3,1,1,30,1,1,1,3,3
C04,2022,R04,95.0,,4,1,1,1,25,-1,1,2,5,6
C05,2009,R05,,,4,3,2,0,70,1,,1,7,1
C06,2023,R06,55.9,-3.2,97,3,-1,1,20,1,-1,1,1,6
""",
    "Vehicles.csv": """\
collision_index,vehicle_reference,collision_year,vehicle_type,vehicle_manoeuvre,age_of_driver,age_of_vehicle,\
engine_capacity_cc
C01,1,2020,9,18,34,5,1598
C01,2,2020,1,18,98,-1,998
C01,2,2020,11,4,40,3,2000
C02,1,2021,9,99,120,81,15000
C03,1,2021,19,18,110,0,12000
C04,98,2022,3,2,22,1,125
C04,99,2022,5,2,23,2,600
C99,1,2022,9,18,50,10,1200
""",
    "Casualties.csv": """\
collision_index,vehicle_reference,casualty_reference,casualty_severity,casualty_type
C01,1,1,3,9
C01,2,1,2,1
C02,1,1,2,9
C02,1,1,3,0
C03,1,1,3,19
C04,999,1,1,3
C06,7,1,3,0
C98,1,1,3,9
""",
}


def write_files(directory: Path, files: Mapping[str, str]) -> str:
    for filename, text in files.items():
        (directory / filename).parent.mkdir(parents=True, exist_ok=True)
        (directory / filename).write_text(text, encoding="utf-8", newline="")
    return str(directory)


def make_edited_release(filename: str, old: str, new: str) -> dict[str, str]:
    """Return the sample files with the first occurrence of `old` in `filename` replaced by `new`."""
    assert old in FILES[filename]
    return {**FILES, filename: FILES[filename].replace(old, new, 1)}


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under the directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
