"""Default filter selections used by the built-in reports when the caller provides none."""

from starmart.reports.selection import Selection

_YEAR = 2023
_EMPLOYEES = (
    "Ilvane Torvessik",
    "Brusko Maldrevi",
    "Oshenna Quillbrand",
    "Perrow Zandelith",
)
_REGIONS = ("Calvessa", "Dorrowmere")
_TERRITORIES = ("Velmorrin", "Tashkerry", "Ondrevale")

CORE_TEAM = Selection(_YEAR, _EMPLOYEES, _REGIONS, _TERRITORIES)

DASHBOARD_SELECTIONS = {
    "all": Selection(),
    "focus": Selection(year=_YEAR, regions=_REGIONS),
}

COMPARED_SELECTIONS = {
    "none": Selection(),
    "year": Selection(year=_YEAR),
    "employees": Selection(employees=_EMPLOYEES),
    "regions": Selection(regions=_REGIONS),
    "territories": Selection(territories=_TERRITORIES),
    "combined": CORE_TEAM,
    "year_1990": Selection(year=1990),
}
