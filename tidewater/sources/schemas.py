"""Declared schemas of the raw files.

Codes with leading zeros or letters (departments "01" and "2A", communes,
postcodes, parcel ids) are text; declaring them stops inference from turning
"01000" into 1000.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(spec: str) -> StructType:
    types = {"string": StringType(), "int": IntegerType(), "long": LongType(), "double": DoubleType(), "date": DateType(), "timestamp_ntz": TimestampNTZType()}
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(StructField(name, types[typ], True))
    return StructType(fields)


# Property transfers: the 40 published columns, in file order.
PROPERTY_MUTATIONS = _schema(
    "id_mutation string, date_mutation date, numero_disposition string, nature_mutation string, "
    "valeur_fonciere double, adresse_numero string, adresse_suffixe string, adresse_nom_voie string, "
    "adresse_code_voie string, code_postal string, code_commune string, nom_commune string, "
    "code_departement string, ancien_code_commune string, ancien_nom_commune string, id_parcelle string, "
    "ancien_id_parcelle string, numero_volume string, lot1_numero string, lot1_surface_carrez double, "
    "lot2_numero string, lot2_surface_carrez double, lot3_numero string, lot3_surface_carrez double, "
    "lot4_numero string, lot4_surface_carrez double, lot5_numero string, lot5_surface_carrez double, "
    "nombre_lots int, code_type_local string, type_local string, surface_reelle_bati double, "
    "nombre_pieces_principales int, code_nature_culture string, nature_culture string, "
    "code_nature_culture_speciale string, nature_culture_speciale string, surface_terrain double, "
    "longitude double, latitude double"
)

# The ten property columns the analyses keep.
PROPERTY_KEPT = [
    "date_mutation", "valeur_fonciere", "code_postal", "nom_commune", "code_departement",
    "type_local", "surface_reelle_bati", "nombre_pieces_principales", "longitude", "latitude",
]

# Road crashes: characteristics, places, vehicles and people.
ROAD_CRASHES = _schema(
    "num_acc long, jour int, mois int, an int, hrmn string, lum int, dep string, com string, agg int, "
    "inter int, atm int, col int, adr string, lat string, lon string"
)
CRASH_PLACES = _schema(
    "num_acc long, catr int, voie string, circ int, nbv int, surf int, infra int, situ int, vma int"
)
CRASH_VEHICLES = _schema(
    "num_acc long, id_vehicule long, num_veh string, senc int, catv int, obs int, obsm int, choc int, manv int, motor int"
)
CRASH_PEOPLE = _schema(
    "num_acc long, id_usager long, id_vehicule long, num_veh string, place int, catu int, grav int, sexe int, "
    "an_nais int, trajet int, secu1 int"
)

# Films: ratings and titles.
FILM_RATINGS = _schema("userid long, movieid long, rating double, rated_at long")
FILM_TITLES = _schema("movieid long, title string, genres string")

# Zone lookup and raw trip records.
TAXI_ZONES = _schema("locationid long, borough string, zone string, service_zone string")
TAXI_TRIPS = _schema(
    "vendorid int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count long, trip_distance double, ratecodeid long, store_and_fwd_flag string, "
    "pulocationid int, dolocationid int, payment_type long, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, airport_fee double"
)

# Raw feed documents: fetch time, feed name and the JSON body as text.
FEED_DOCUMENTS = _schema("fetched_at timestamp_ntz, feed string, body string")
