"""Job-site geography: zone, quadrant, distance ring and urban density.

Sites carry two decimal-degree columns.  Every classifier is a chain of
range tests (inclusive bounds, first match wins), so it compiles to one
``CASE`` expression and runs inside code generation.  The boxes and the city
centre are parameters; the defaults are the distributor's operating area.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from mixline.functions.rules import col, first_match

KM_PER_DEGREE = 111.0


@dataclass(frozen=True)
class Box:
    """An inclusive latitude/longitude rectangle; a ``None`` side is unbounded."""

    lat_min: float | None = None
    lat_max: float | None = None
    lon_min: float | None = None
    lon_max: float | None = None

    def contains(self, lat: Column, lon: Column) -> Column:
        cond = F.lit(True)
        if self.lat_min is not None:
            cond = cond & (lat >= self.lat_min)
        if self.lat_max is not None:
            cond = cond & (lat <= self.lat_max)
        if self.lon_min is not None:
            cond = cond & (lon >= self.lon_min)
        if self.lon_max is not None:
            cond = cond & (lon <= self.lon_max)
        return cond


# Named zones in test order (the first match wins).  The Callao box comes after
# boxes that cover it, so it is never reached; it is kept as the source defines it.
DEFAULT_ZONES: tuple[tuple[str, Box], ...] = (
    ("ZONA_NORTE", Box(-12.0, -11.8, -77.2, -76.8)),
    ("ZONA_CENTRO", Box(-12.15, -12.0, -77.2, -76.8)),
    ("ZONA_SUR", Box(-12.35, -12.15, -77.2, -76.8)),
    ("ZONA_ESTE", Box(None, None, -76.8, -76.5)),
    ("ZONA_OESTE", Box(None, None, -77.5, -77.2)),
    ("ZONA_CALLAO", Box(-12.1, -11.9, -77.3, -77.0)),
)


@dataclass(frozen=True)
class CityModel:
    """Parameters of the geographic classifiers."""

    centre_lat: float = -12.05
    centre_lon: float = -77.05
    zones: tuple[tuple[str, Box], ...] = DEFAULT_ZONES
    # Distance rings: upper bound in km and label; beyond the last is "far".
    rings: tuple[tuple[float, str], ...] = (
        (5.0, "ANILLO_CENTRO_5KM"),
        (10.0, "ANILLO_MEDIO_10KM"),
        (20.0, "ANILLO_EXTERIOR_20KM"),
    )
    ring_beyond: str = "ANILLO_LEJANO_MAS20KM"
    commercial_box: Box = field(default_factory=lambda: Box(-12.08, -12.02, -77.08, -77.02))
    residential_box: Box = field(default_factory=lambda: Box(-12.2, -11.9, -77.15, -76.9))
    metro_box: Box = field(default_factory=lambda: Box(-12.3, -11.8, -77.3, -76.7))


DEFAULT_CITY = CityModel()


def _both(lat, lon) -> Column:
    return col(lat).isNull() | col(lon).isNull()


def geo_zone(lat, lon, city: CityModel = DEFAULT_CITY) -> Column:
    lat, lon = col(lat), col(lon)
    rules = [(_both(lat, lon), "ZONA_SIN_COORDENADAS")]
    rules += [(box.contains(lat, lon), name) for name, box in city.zones]
    return first_match(rules, "ZONA_PERIFERICA")


def geo_quadrant(lat, lon, city: CityModel = DEFAULT_CITY) -> Column:
    """Quadrant around the centre.  The east/west labels are as the business uses them."""
    lat, lon = col(lat), col(lon)
    north = lat >= city.centre_lat
    west = lon >= city.centre_lon
    return first_match(
        [
            (_both(lat, lon), "SIN_COORDENADAS"),
            (north & west, "CUADRANTE_NOROESTE"),
            (north, "CUADRANTE_NORESTE"),
            (west, "CUADRANTE_SUROESTE"),
        ],
        "CUADRANTE_SURESTE",
    )


def km_between(lat, lon, other_lat, other_lon) -> Column:
    """Equirectangular distance between two points, using the first one's latitude for the cosine."""
    lat, lon = col(lat).cast("double"), col(lon).cast("double")
    dy = F.lit(KM_PER_DEGREE) * (lat - col(other_lat).cast("double"))
    dx = F.lit(KM_PER_DEGREE) * (lon - col(other_lon).cast("double")) * F.cos(F.radians(lat))
    return F.sqrt(F.pow(dy, 2) + F.pow(dx, 2))


def distance_km(lat, lon, city: CityModel = DEFAULT_CITY) -> Column:
    """Distance of a site from the centre."""
    return km_between(lat, lon, F.lit(city.centre_lat), F.lit(city.centre_lon))


def distance_ring(lat, lon, city: CityModel = DEFAULT_CITY) -> Column:
    km = distance_km(lat, lon, city)
    rules = [(_both(lat, lon), "SIN_COORDENADAS")]
    rules += [(km <= bound, label) for bound, label in city.rings]
    return first_match(rules, city.ring_beyond)


def urban_density(lat, lon, city: CityModel = DEFAULT_CITY) -> Column:
    lat, lon = col(lat), col(lon)
    return first_match(
        [
            (_both(lat, lon), "DENSIDAD_DESCONOCIDA"),
            (city.commercial_box.contains(lat, lon), "DENSIDAD_ALTA_COMERCIAL"),
            (city.residential_box.contains(lat, lon), "DENSIDAD_MEDIA_RESIDENCIAL"),
            (~city.metro_box.contains(lat, lon), "DENSIDAD_BAJA_PERIFERICA"),
        ],
        "DENSIDAD_MEDIA_MIXTA",
    )
